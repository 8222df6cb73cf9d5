"""Hours with far more or fewer events than is usual at their time of day.

An hour is judged by its share of its day, against the same hour of comparable days, so
regular peaks and busy days raise no alarm. Middles are weighted by each day's events, and
one extreme day can't move them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unusual_hours(events: DataFrame, season: str = "day") -> DataFrame:
    """Every hour of every day with events: its events, the expected number, and ``status`` high, low or normal.

    With ``season`` 'week' a day is compared with days of its own weekday, with 'day' with all.
    """
    if season not in ("day", "week"):
        raise ValueError(f"season must be 'day' or 'week', not {season!r}")
    counts = events.groupBy("event_date", F.hour("timestamp").alias("at")).agg(F.count("*").alias("n"))
    days = counts.groupBy("event_date").agg(F.sum("n").alias("of_day"), F.map_from_entries(F.collect_list(F.struct("at", "n"))).alias("by_hour"))
    hours = days.select("event_date", "of_day", "by_hour", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("at"))
    hours = hours.select("event_date", "of_day", "at", F.coalesce(F.try_element_at("by_hour", "at"), F.lit(0)).cast("bigint").alias("events"))
    # One row per compared day: small groups, whatever the number of events.
    alike = ["at"] if season == "day" else ["at", F.dayofweek("event_date")]

    def with_middle(rows: DataFrame, value: Column, name: str) -> DataFrame:
        """The least value that days with at least half of all events do not exceed."""
        rows = rows.withColumn("_value", value)
        upto = F.sum("of_day").over(Window.partitionBy(*alike).orderBy("_value").rangeBetween(Window.unboundedPreceding, 0))
        group = Window.partitionBy(*alike)
        rows = rows.withColumn("_upto", upto).withColumn("_all", F.sum("of_day").over(group))
        return rows.withColumn(name, F.min(F.when(2 * F.col("_upto") >= F.col("_all"), F.col("_value"))).over(group)).drop("_value", "_upto", "_all")

    share = F.col("events") / F.col("of_day")
    hours = with_middle(hours, share, "usual")
    hours = with_middle(hours, F.abs(share - F.col("usual")), "spread")
    expected = F.col("usual") * F.col("of_day")
    margin = 10 + expected / 5 + 3 * F.col("spread") * F.col("of_day")
    status = F.when(F.col("events") > expected + margin, "high").when(F.col("events") < expected - margin, "low").otherwise("normal")
    hour = F.timestamp_seconds(F.unix_seconds(F.col("event_date").cast("timestamp")) + F.col("at") * 3600)
    return hours.select(hour.alias("hour"), "events", expected.alias("expected"), status.alias("status"))
