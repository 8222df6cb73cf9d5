"""The log is loaded into the same tables that jobs rewrite and reports read."""

import pytest
from pyspark.sql import functions as F
from pulseboard.operators.ingest import accepted_events
from pulseboard.plans import loading, reports
from pulseboard.sources import tables


def test_events_already_stored_are_not_stored_again(spark, data_dir, scratch):
    events = accepted_events(tables.wire_events(spark, str(data_dir / "odd")))
    assert loading.not_yet_stored(events, events).count() == 0
    assert loading.not_yet_stored(events, events.limit(0)).count() == events.distinct().count()
