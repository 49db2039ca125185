"""Column expressions and byte tables for words, lines and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.session import run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Lower-cases A-Z in UTF-8 bytes and leaves every other byte; ``bytes.split()`` then cuts at the same white space.
LOWER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: As LOWER_BYTES, and ASCII characters other than letters and digits become spaces.
WORD_BYTES = bytes(
    b if b >= 128 or chr(LOWER_BYTES[b]).isalnum() else 32 for b in LOWER_BYTES
)


def words(text: Column) -> Column:
    """Array of the runs of characters between ASCII white space; empty for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, everything else unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def row_key(*columns: str) -> Column:
    """A 128-bit text key of the named columns, in which null differs from every value."""
    parts = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return F.md5(F.concat_ws("\u0001", *parts))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = run_dir(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
