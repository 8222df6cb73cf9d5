"""Readers for the stored tables, with fixed schemas.

A table is a Parquet file or folder ``<name>.parquet``, or, once a job has written it to
the same folder, the latest version of the warehouse table ``<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.schemas import CONTENT_CATALOG, HOURLY_ENGAGEMENT, USER_EVENTS, WIRE_EVENTS
from pulseboard.sources.warehouse import Warehouse

SCHEMAS = {
    "user_events": USER_EVENTS,
    "wire_events": WIRE_EVENTS,
    "hourly_engagement": HOURLY_ENGAGEMENT,
    "content_catalog": CONTENT_CATALOG,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its fixed schema (no inference)."""
    warehouse = Warehouse(spark, tables_dir)
    if warehouse.exists(name):
        return warehouse.read(name).select(*SCHEMAS[name].fieldNames())
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_events")


def wire_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "wire_events")


def hourly_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hourly_engagement")


def content_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "content_catalog")
