"""Percentiles of viewing time from mergeable hourly partials.

A partial holds a KLL sketch of the durations of one hour and region. Merged sketches
answer any span of hours without reading events again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.expressions import action_is, hour_of

# Size of a sketch: ranks are then off by about 0.3 %, and small sketches are exact.
SKETCH_SIZE = 1000


def view_duration_partials(events: DataFrame) -> DataFrame:
    """Timed views and the sketch of their durations per hour and region."""
    timed = events.where(action_is("view") & F.col("duration_seconds").isNotNull())
    return timed.groupBy(hour_of().alias("hour"), "region").agg(
        F.count("*").alias("timed_views"),
        F.kll_sketch_agg_bigint(F.col("duration_seconds").cast("bigint"), F.lit(SKETCH_SIZE)).alias("durations"),
    )


def view_duration_percentiles(partials: DataFrame, first_hour: str, last_hour: str) -> DataFrame:
    """Number and 50th, 90th and 99th percentile of timed views per region, from the first to the last hour."""
    span = partials.where(F.col("hour").between(F.lit(first_hour).cast("timestamp"), F.lit(last_hour).cast("timestamp")))
    merged = span.groupBy("region").agg(
        F.sum("timed_views").cast("bigint").alias("timed_views"), F.kll_merge_agg_bigint("durations", F.lit(SKETCH_SIZE)).alias("durations")
    )
    at = lambda q: F.kll_sketch_get_quantile_bigint("durations", F.lit(q)).cast("int")
    return merged.select("region", "timed_views", at(0.5).alias("p50"), at(0.9).alias("p90"), at(0.99).alias("p99"))
