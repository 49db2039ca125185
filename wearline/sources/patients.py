"""Clinical records from CSV files whose header lines name the columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATIENT_SCHEMA = T.StructType(
    [T.StructField("patient_id", T.LongType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in (
            "age", "anaemia", "creatinine_phosphokinase", "diabetes", "ejection_fraction", "high_blood_pressure",
            "platelets", "serum_creatinine", "serum_sodium", "sex", "smoking", "time",
        )
    ]
    + [T.StructField("death_event", T.IntegerType())]
)


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by the names in their header lines; files without a line are left out."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    # Lines of a file's first block get growing numbers in reading order.
    first = lines.where("start = 0").withColumn("n", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("value", "n").alias("header"))
    names = F.transform(F.split(F.regexp_replace("header", "[﻿\r\"]", ""), ","), F.trim)
    found = first.groupBy(names.alias("names")).agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    return {tuple(r["names"]): r["files"] for r in found}


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Typed rows of all CSV files below ``path``.

    Every file's own header line says where its columns stand; upper and lower
    case are the same.  Columns that ``schema`` lacks are left out.  A file
    without one of its columns is an error, and so is a value of another type.
    Empty fields are null.
    """
    types = {f.name.lower(): f for f in schema.fields}
    parts = []
    for header, files in sorted(csv_headers(spark, path).items()):
        names = [n.lower() for n in header]
        if missing := [n for n in types if n not in names]:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        fields = [T.StructField(types[n].name if n in types else f"_other_{i}", types[n].dataType if n in types else T.StringType()) for i, n in enumerate(names)]
        rows = spark.read.csv(files, schema=T.StructType(fields), header=True, mode="FAILFAST", enforceSchema=True)
        parts.append(rows.select(*schema.fieldNames()))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def read_patient_csv(spark: SparkSession, path: str) -> DataFrame:
    """Clinical records; the label may be headed DEATH_EVENT."""
    return read_table_csv(spark, path, PATIENT_SCHEMA)
