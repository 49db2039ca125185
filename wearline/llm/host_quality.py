"""Quality rules per document and per host.

Each document is measured on its whole text.  Failures are counted per host,
each host's failure rate is shrunk towards the rate of all hosts with a beta
prior fitted to them, and the verdict on a host applies to its documents.

Null or empty text has no words and fails the base rules; a null host is a
host of its own.  Repeated rows count as often as they occur.  An empty table
gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.text import words

SYMBOLS = r"[#*$%&|<>]+"


@dataclass(frozen=True)
class HostRules:
    """min_words, max_repeat_share: base rules.  The other shares only mark a
    document as failed in its host's count.  max_host_rate: hosts whose shrunk
    failure rate reaches it lose all documents."""

    min_words: int = 50
    max_repeat_share: float = 0.5
    max_symbol_share: float = 0.1
    max_dup_line_share: float = 0.3
    max_host_rate: float = 0.5


def _repeat_words(tokens: str) -> Column:
    """Words inside 3-word windows that occur at least twice in the array column ``tokens``."""
    at = lambda i: F.get(F.col(tokens), i)
    return F.transform(
        F.slice(F.col(tokens), F.lit(1), F.greatest(F.size(tokens) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, at(i + 1), at(i + 2)).alias("h"), i.alias("i")),
    )


def measure(docs: DataFrame, text: str = "text", rules: HostRules = HostRules()) -> DataFrame:
    """Append the struct column ``measures`` (replacing one of that name) to ``docs``."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.col("_hq_sorted")
    same = lambda i: F.get(windows, i)["h"]
    symbols = F.length(F.coalesce(F.col(text), F.lit(""))) - F.length(
        F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SYMBOLS, "")
    )
    measured = (
        docs.withColumns({"_hq_words": words(F.col(text)), "_hq_lines": lines, "_hq_symbols": symbols})
        .withColumn("_hq_sorted", F.sort_array(_repeat_words("_hq_words")))
        .withColumn(
            "_hq_repeats",
            F.filter(windows, lambda x, i: x["h"].eqNullSafe(F.when(i > 0, same(i - 1))) | x["h"].eqNullSafe(same(i + 1))),
        )
        .withColumn(
            "measures",
            F.struct(
                F.size("_hq_words").cast("long").alias("n_words"),
                F.aggregate("_hq_words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
                F.col("_hq_symbols").cast("long").alias("n_symbols"),
                F.size("_hq_lines").cast("long").alias("n_lines"),
                (F.size("_hq_lines") - F.size(F.array_distinct("_hq_lines"))).cast("long").alias("n_dup_lines"),
                F.size(
                    F.array_distinct(F.flatten(F.transform("_hq_repeats", lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
                ).cast("long").alias("n_repeat_words"),
            ),
        )
        .drop("_hq_words", "_hq_lines", "_hq_symbols", "_hq_sorted", "_hq_repeats")
    )
    m = F.col("measures")
    base = (m["n_words"] < rules.min_words) | (m["n_repeat_words"] > rules.max_repeat_share * m["n_words"])
    failed = (
        base
        | (m["n_symbols"] > rules.max_symbol_share * m["word_chars"])
        | (m["n_dup_lines"] > rules.max_dup_line_share * m["n_lines"])
    )
    return measured.withColumn("measures", m.withField("base_failed", base).withField("failed", failed))


def host_verdicts(measured: DataFrame, host: str = "source", rules: HostRules = HostRules()) -> DataFrame:
    """One row per host: ``host``, ``n_docs``, ``n_failed``, ``host_rate`` (shrunk) and ``host_kept``.

    The beta prior has the mean of the hosts' rates, and their variance less
    what chance alone adds to the rates of small hosts (method of moments).
    Where chance explains all of it, as with hosts of one document each, every
    host has the mean rate.  A single host weighs against one document.
    """
    by_host = measured.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("measures.failed").cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    prior = by_host.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("n_docs")).alias("chance")).first()
    mean = prior["mean"] or 0.0
    between = (prior["var"] or 0.0) - mean * (1 - mean) * (prior["chance"] or 0.0)
    if prior["var"] and between <= 1e-12:
        shrunk = F.lit(mean)
    else:
        weight = max(mean * (1 - mean) * (1 - prior["chance"]) / between - 1, 1.0) if prior["var"] else 1.0
        shrunk = (F.col("n_failed") + weight * mean) / (F.col("n_docs") + weight)
    return by_host.withColumn("host_rate", shrunk).withColumn("host_kept", shrunk < rules.max_host_rate)


def judge(measured: DataFrame, verdicts: DataFrame, host: str = "source") -> DataFrame:
    """Append ``host_rate`` and ``kept``: the base rules hold and the host is not rejected."""
    own = measured.drop("host_rate", "kept")
    found = verdicts.select(F.col("host").alias("_hq_host"), F.col("host_rate"), "host_kept")
    return (
        own.join(found, F.col(host).eqNullSafe(F.col("_hq_host")), "left")
        # One condition on both sides of the join: a filter on it can't move below the join, where the
        # optimizer would evaluate the measures once per word.
        .withColumn("kept", F.when(F.col("host_kept"), ~F.col("measures.base_failed")).otherwise(F.lit(False)))
        .drop("_hq_host", "host_kept")
    )


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    The texts are measured twice, once for the hosts' rates and once for the
    rows, which costs less than storing them with the measures in between.
    """
    verdicts = host_verdicts(measure(docs.select(text, host), text), host)
    row = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.col(host).alias("host"))
    return judge(measure(row), verdicts, "host").where("kept").select("row.*")
