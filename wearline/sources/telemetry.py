"""Telemetry sources chosen by configuration: headerless text files, documents, databases.

Every source returns the same tidy shape: unit, cycle, settings and sensors as
columns, one row per stored row, missing values as null.  Filters on the unit are written so Spark
pushes them into the source (Parquet row groups, the database's WHERE).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from wearline.config import ARRIVAL, CYCLE, SENSOR_COLUMNS, SETTING_COLUMNS, UNIT
from wearline.functions.expressions import nan_to_null

# ISO-8601 with microseconds and offset, as telemetry documents carry their times.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

TELEMETRY_SCHEMA = StructType(
    [StructField(UNIT, LongType()), StructField(CYCLE, IntegerType()), StructField(ARRIVAL, TimestampType())]
    + [StructField(c, DoubleType()) for c in SETTING_COLUMNS + SENSOR_COLUMNS]
)


#: Columns that every source has, in the order of the text files.
STORED_COLUMNS = (UNIT, CYCLE, *SETTING_COLUMNS, *SENSOR_COLUMNS)


@dataclass(frozen=True)
class SourceConfig:
    """Where telemetry comes from: ``active_source`` is csv, documents or sql, and alone picks the source.

    The other settings describe each source and may all be present.
    """

    active_source: str = "csv"
    csv_path: str = ""
    documents_path: str = ""
    sql_url: str = ""
    sql_table: str = "engine_cycles"
    sql_properties: dict[str, str] = field(default_factory=dict)


def _for_unit(df: DataFrame, unit: int | None) -> DataFrame:
    return df if unit is None else df.filter(F.col(UNIT) == F.lit(unit))


def read_telemetry_documents(spark: SparkSession, path: str, unit: int | None = None,
                             schema: StructType = TELEMETRY_SCHEMA, id_field: str = "_id") -> DataFrame:
    """Telemetry documents (JSON lines) with an explicit schema; the store's own id is dropped."""
    with_id = schema if id_field in schema.fieldNames() else StructType(schema.fields + [StructField(id_field, StringType())])
    docs = spark.read.schema(with_id).option("timestampFormat", ISO_MICROS).json(path)
    return _for_unit(docs.drop(id_field), unit)


def read_telemetry_jdbc(spark: SparkSession, url: str, table: str, unit: int | None = None,
                        properties: dict[str, str] | None = None, partitions: int = 8,
                        bounds: tuple[int, int] | None = None) -> DataFrame:
    """A telemetry table of a relational database, read in parallel ranges of unit_id.

    With ``bounds`` (lowest and highest unit id) Spark issues ``partitions``
    range queries on unit_id; a unit filter is pushed into each query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if bounds is not None and unit is None:
        reader = (reader.option("partitionColumn", UNIT).option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1] + 1)).option("numPartitions", str(partitions)))
    return _for_unit(reader.load(), unit)


def read_telemetry_text(spark: SparkSession, path: str, unit: int | None = None) -> DataFrame:
    """Text files without a header, whose columns are separated by white space; blank lines are no rows.

    ``NaN``, a missing column at the end of a line and text that is no number are null.
    """
    tokens = F.split(F.regexp_replace("value", r"^\s+|\s+$", ""), r"\s+")
    lines = spark.read.text(path).where(F.col("value").rlike(r"\S")).select(tokens.alias("t"))
    types = {UNIT: "bigint", CYCLE: "int"}
    return _for_unit(lines.select(*(F.get("t", F.lit(i)).try_cast(types.get(c, "double")).alias(c) for i, c in enumerate(STORED_COLUMNS))), unit)


def read_telemetry(spark: SparkSession, cfg: SourceConfig, unit: int | None = None) -> DataFrame:
    """The telemetry of the configured source, or of one unit of it; an unknown source is an error."""
    readers = {
        "csv": lambda: read_telemetry_text(spark, cfg.csv_path, unit),
        "documents": lambda: read_telemetry_documents(spark, cfg.documents_path, unit),
        "sql": lambda: read_telemetry_jdbc(spark, cfg.sql_url, cfg.sql_table, unit, cfg.sql_properties),
    }
    if cfg.active_source not in readers:
        raise ValueError(f"unknown telemetry source {cfg.active_source!r}; expected one of {', '.join(readers)}")
    rows = readers[cfg.active_source]().select(*STORED_COLUMNS)
    return rows.withColumns({c: nan_to_null(c) for c in SETTING_COLUMNS + SENSOR_COLUMNS})
