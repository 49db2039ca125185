"""Parsing landed whitespace-delimited telemetry text, line by line, on Spark.

Lines arrive as rows (file name, line number, text) — as produced by
``spark.read.text`` with the input file name, or by a table of landed
lines.  Train and test files hold 26 tokens per line (unit, cycle, three
settings, 21 sensors); RUL files hold one integer per line, line k belonging
to unit k of the matching test file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.config import SENSOR_COLUMNS, SETTING_COLUMNS

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TOKENS = 2 + len(SETTING_COLUMNS) + len(SENSOR_COLUMNS)


def file_name(path: F.Column) -> F.Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def stripped(line: F.Column) -> F.Column:
    """The line without leading or trailing white space (blanks, tabs, carriage returns)."""
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files as (source_file, line_no, line) rows.

    Each file is read whole (``wholetext``) so line numbers are exact; the
    files are batch-sized, and many files are read in parallel.  A final
    empty piece after the last newline is not a line.
    """
    whole = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("source_file"), "value")
    parts = F.split("value", "\n")
    lines = whole.select("source_file", F.posexplode(parts).alias("_i", "line"), F.size(parts).alias("_n"))
    last_empty = (F.col("_i") == F.col("_n") - 1) & (F.col("line") == "")
    return lines.filter(~last_empty).select("source_file", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def parse_telemetry_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) of train_/test_ files; blank lines are skipped.

    A line is good with exactly 26 tokens, integer unit >= 0 and cycle >= 1 and
    decimal numbers (plain or exponent form) for the other 24; anything else
    (``NaN``, ``n/a``, short or garbled lines) is quarantined unchanged.
    """
    name = file_name(F.col("source_file"))
    wanted = lines.filter(name.startswith("train_") | name.startswith("test_"))
    staged = wanted.withColumn("_s", stripped(F.col("line"))).filter(F.col("_s") != "")
    staged = staged.withColumn("_t", F.split(F.col("_s"), r"\s+"))
    shape_ok = (
        (F.size("_t") == TOKENS)
        & F.col("_t")[0].rlike(INTEGER)
        & F.col("_t")[1].rlike(INTEGER)
        & F.forall(F.slice("_t", 3, TOKENS - 2), lambda t: t.rlike(DECIMAL))
    )
    unit = F.when(shape_ok, F.col("_t")[0].try_cast("bigint"))
    cycle = F.when(shape_ok, F.col("_t")[1].try_cast("int"))
    typed = staged.select(
        "source_file", "line_no", "line",
        unit.alias("unit"), cycle.alias("cycle"),
        *[F.when(shape_ok, F.col("_t")[i + 2].try_cast("double")).alias(c) for i, c in enumerate(SETTING_COLUMNS + SENSOR_COLUMNS)],
    )
    good = F.coalesce((F.col("unit") >= 0) & (F.col("cycle") >= 1), F.lit(False))
    ok = typed.filter(good).drop("line")
    quarantine = typed.filter(~good).select("source_file", "line_no", "line")
    return ok, quarantine


def parse_rul_lines(lines: DataFrame) -> DataFrame:
    """source_file, test_file, unit (= line number), rul (null when not a whole number)."""
    name = file_name(F.col("source_file"))
    rul = lines.filter(name.startswith("RUL_")).withColumn("_s", stripped(F.col("line"))).filter(F.col("_s") != "")
    test_file = F.regexp_replace(F.col("source_file"), r"RUL_([^/]*)$", "test_$1")
    value = F.when(F.col("_s").rlike(INTEGER), F.col("_s").try_cast("int"))
    return rul.select("source_file", test_file.alias("test_file"), F.col("line_no").cast("long").alias("unit"), value.alias("rul"))
