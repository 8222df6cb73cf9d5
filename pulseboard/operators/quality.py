"""Data-quality jobs on the fact table: repeated rows and repeated event ids.

Rows are compared on all ten columns, with null equal to null, by grouping on
the full row. Grouping pre-aggregates in every task before the shuffle, so even
a row repeated millions of times reaches the reducer as one partial per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.schemas import USER_EVENT_COLUMNS


def row_copies(events: DataFrame) -> DataFrame:
    """One row per distinct full row with ``copies``, the number of equal rows."""
    return events.groupBy(*USER_EVENT_COLUMNS).agg(F.count("*").alias("copies"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Distinct full rows of the fact table with their copy counts."""
    return row_copies(events)


DEDUPLICATE_EVENTS_SQL = """
SELECT event_id, user_id, content_id, action, platform, region, session_id, "timestamp", duration_seconds,
       event_date, count(*) AS copies
FROM user_events
GROUP BY event_id, user_id, content_id, action, platform, region, session_id, "timestamp", duration_seconds,
         event_date
"""


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event ids stored more than once: copies, distinct variants and exact repeats."""
    per_id = row_copies(events).groupBy("event_id").agg(
        F.sum("copies").cast("bigint").alias("copies"), F.count("*").alias("variants")
    )
    return per_id.where(F.col("copies") > 1).withColumn("exact_repeats", F.col("copies") - F.col("variants"))


DUPLICATE_EVENTS_SQL = """
SELECT event_id, sum(copies)::BIGINT AS copies, count(*) AS variants, (sum(copies) - count(*))::BIGINT AS exact_repeats
FROM (SELECT event_id, count(*) AS copies FROM user_events
      GROUP BY event_id, user_id, content_id, action, platform, region, session_id, "timestamp", duration_seconds,
               event_date)
GROUP BY event_id HAVING sum(copies) > 1
"""
