"""Stored corpus tables and intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulseboard.session import fresh_dir


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table: a Parquet file, or a folder of them."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared folder and read it back, so that nothing recomputes it.

    A lost executor then costs only its running tasks. The table stays until the
    owner of the shared folder clears it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
