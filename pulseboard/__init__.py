"""pulseboard: engagement analytics on Spark.

The package turns a raw log of JSON engagement messages (views, likes, shares and
comments) into a day-partitioned fact table, keeps one-minute KPIs and mergeable
hourly rollups, and answers dashboard and audit reports over the stored tables.
Every transform is a ``DataFrame -> DataFrame`` function, so the same code runs in
batch jobs and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
