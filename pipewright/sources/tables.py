"""Typed readers for the stored tables and the contact feed.

Every read uses the declared schema, so no file is sampled for inference
and Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipewright import schemas


def table_path(location: str, name: str) -> str:
    """Path of a table stored as ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Scan one stored table with its declared schema.

    ``fmt`` is any Spark file format; ``"jdbc"`` reads a database table named
    ``name`` from the JDBC URL ``location``, partitioned by the caller's
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` options.
    """
    schema = schemas.TABLES[name]
    if fmt == "jdbc":
        reader = spark.read.format("jdbc").option("url", location).option("dbtable", name)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        df = reader.load()
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    reader = spark.read.schema(schema).format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    path = table_path(location, name) if fmt == "parquet" else f"{location.rstrip('/')}/{name}"
    return reader.load(path)


def accounts(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, "accounts_and_leads", location)


def deals(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, "commercial_deals", location)


def contract_tiers(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, "contract_tiers", location)


def contact_events(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, "contact_events", location)


def scorer_replies(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, "scorer_replies", location)


def crm_contacts(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, "crm_contacts", location)


def flatten_contacts(events: DataFrame) -> DataFrame:
    """Contact events with the eight properties as top-level columns, values unchanged."""
    return events.select(
        "id",
        F.col("occurredAt").alias("occurred_at"),
        "landed_at",
        *[F.col("properties").getField(p).alias(p) for p in schemas.CONTACT_PROPERTIES],
    )


def read_contacts(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Read nested contact records (JSON lines by default) and flatten them."""
    return flatten_contacts(spark.read.schema(schemas.CONTACT_EVENTS).format(fmt).load(path))
