"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they stay inside the
JVM and whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Alert severities from least to most urgent.
SEVERITIES = ("info", "warning", "critical")

# Upper edges of the standard serving-latency histogram, in seconds.
LATENCY_EDGES = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0)


def nan_to_null(col: Column | str) -> Column:
    """NaN read as a missing value, so aggregates skip it like a null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_iso_utc(col: Column | str) -> Column:
    """ISO-8601 text with an offset (``+00:00``, ``Z``; fraction optional) as a UTC instant.

    Unparseable text gives null instead of an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.trim(c))


def iso_utc_text(col: Column | str) -> Column:
    """A timestamp as ISO-8601 UTC text with microseconds and ``+00:00``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")


def severity_rank(col: Column | str) -> Column:
    """Rank of a severity name (info 0, warning 1, critical 2); null when unknown."""
    c = F.col(col) if isinstance(col, str) else col
    ranks = F.create_map(*[x for i, s in enumerate(SEVERITIES) for x in (F.lit(s), F.lit(i))])
    return F.element_at(ranks, F.lower(c))


def check_severity(name: str) -> str:
    if name not in SEVERITIES:
        raise ValueError(f"unknown severity {name!r}; expected one of {', '.join(SEVERITIES)}")
    return name


def safe_div(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0 (metric convention)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(F.try_divide(num.cast("double"), den))


def sigmoid(col: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col))


def softmax(col: Column) -> Column:
    """Softmax of an array of logits, shifted by the maximum for stability."""
    top = F.array_max(col)
    exps = F.transform(col, lambda v: F.exp(v - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(exps, lambda v: v / total)


def argmax(col: Column) -> Column:
    """0-based index of the first largest element of an array."""
    return (F.array_position(col, F.array_max(col)) - 1).cast("int")


def kolmogorov_q(lam: Column, terms: int = 100) -> Column:
    """Asymptotic KS tail Q(λ) = 2 Σ_{k≥1} (−1)^{k−1} exp(−2k²λ²), clipped to [0, 1].

    For λ near zero the series is 1 to double precision (its alternating
    partial sums do not converge there), so that value is returned directly.
    """
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.when(k % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    q = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(2.0) * series))
    return F.when(lam.isNull(), F.lit(None).cast("double")).when(lam < 0.05, F.lit(1.0)).otherwise(q)


def _log_gamma_plus_one(s: Column) -> Column:
    """ln Γ(s + 1) for s a non-negative multiple of one half."""
    whole = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.floor(s).cast("int"), F.lit(1))),
        F.lit(0.0),
        lambda acc, j: acc + F.when(j <= s, F.log(j.cast("double"))).otherwise(F.lit(0.0)),
    )
    half = F.aggregate(
        F.sequence(F.lit(0), F.floor(s).cast("int")),
        F.lit(0.5 * math.log(math.pi)),
        lambda acc, j: acc + F.log(j.cast("double") + F.lit(0.5)),
    )
    return F.when(F.floor(s) == s, whole).otherwise(half)


def chi2_upper_tail(stat: Column, dof: Column, max_terms: int = 4000) -> Column:
    """Upper tail P(X ≥ stat) of the chi-square law with ``dof`` degrees of freedom.

    Computed as 1 − P(dof/2, stat/2) with the power series of the lower
    regularised incomplete gamma function; exact to double precision for the
    few-valued tests it serves.  ``dof = 0`` gives 1.
    """
    s = dof.cast("double") / 2.0
    x = stat.cast("double") / 2.0
    n_terms = F.least(F.lit(max_terms), (x + F.lit(20.0) * F.sqrt(x + 1.0) + 60.0).cast("int"))
    # term_n = x^n / ((s+1)(s+2)...(s+n)); P = x^s e^-x / Γ(s+1) · Σ term_n
    acc0 = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    summed = F.aggregate(
        F.sequence(F.lit(1), F.greatest(n_terms, F.lit(1))),
        acc0,
        lambda acc, n: F.struct(
            (acc["term"] * x / (s + n)).alias("term"),
            (acc["total"] + acc["term"] * x / (s + n)).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    log_prefix = s * F.log(F.greatest(x, F.lit(1e-300))) - x - _log_gamma_plus_one(s)
    lower = F.least(F.lit(1.0), F.exp(log_prefix) * summed)
    upper = F.greatest(F.lit(0.0), F.lit(1.0) - lower)
    return (
        F.when(stat.isNull() | dof.isNull(), F.lit(None).cast("double"))
        .when(dof <= 0, F.lit(1.0))
        .when(x <= 0, F.lit(1.0))
        .when(x > s + F.lit(40.0) * F.sqrt(s + 1.0) + 750.0, F.lit(0.0))
        .otherwise(upper)
    )


def seeded_hash_key(seed: int, key: Column | str) -> Column:
    """md5 of ``'<seed>:<key>'``: a reproducible pseudo-random order per key."""
    c = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat_ws(":", F.lit(str(seed)), c.cast("string")))


def seeded_unit_fraction(seed: int, key: Column | str) -> Column:
    """A value in [0, 1) from the first 32 bits of the seeded md5 of the key."""
    return F.conv(F.substring(seeded_hash_key(seed, key), 1, 8), 16, 10).cast("double") / float(2**32)


def le_label(edge: float | None) -> str:
    """Text of a histogram edge as written ('0.005', '1', '+Inf')."""
    if edge is None or math.isinf(edge):
        return "+Inf"
    text = repr(float(edge))
    return text[:-2] if text.endswith(".0") else text


def struct_array(rows: Iterable[Sequence[object]], names: Sequence[str]) -> Column:
    """A literal array of structs, e.g. for a small grid of thresholds or edges."""
    return F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows])


def utc_day(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))
