"""Writing job outputs as Parquet tables and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> DataFrame:
    """Persist ``df`` to ``path`` and return the written table.

    Reading the table back cuts the lineage: later steps start from the
    files, not from a recomputation of the plan.
    """
    write_parquet(df, path, mode, partition_by)
    spark = SparkSession.getActiveSession() or df.sparkSession
    return spark.read.parquet(path)
