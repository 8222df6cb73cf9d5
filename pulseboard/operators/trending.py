"""Each hour's most active content from mergeable frequent-items sketches.

A sketch tracks a bounded number of content ids. Its estimates exceed the true number of
events by at most 3.5 / 4096 of the hour's events, merged or not, and are exact in hours
with no more ids than it tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.expressions import hour_of

TRACKED_IDS = 3072
LEAST_PERCENT = 1


def count_content(events: DataFrame) -> DataFrame:
    """Per hour, the exact number of events and a sketch of the most active content."""
    sketch = F.expr(f"approx_top_k_accumulate(content_id, {TRACKED_IDS})")
    return events.groupBy(hour_of().alias("hour")).agg(F.count("*").alias("hour_events"), sketch.alias("content"))


def merge_counts(partials: DataFrame) -> DataFrame:
    """Partial results of the same hours as one row per hour."""
    sketch = F.expr(f"approx_top_k_combine(content, {TRACKED_IDS})")
    return partials.groupBy("hour").agg(F.sum("hour_events").alias("hour_events"), sketch.alias("content"))


def trending_content(partials: DataFrame) -> DataFrame:
    """The content ids that make up ``LEAST_PERCENT`` of their hour's events, as estimated."""
    # No more ids than this can reach the percentage, even if all are overestimated.
    found = F.expr(f"inline(approx_top_k_estimate(content, {2 * 100 // LEAST_PERCENT}))").alias("content_id", "events")
    ids = merge_counts(partials).select("hour", "hour_events", found)
    return ids.where(F.col("events") * 100 >= F.col("hour_events") * LEAST_PERCENT).select("hour", "content_id", "events", "hour_events")
