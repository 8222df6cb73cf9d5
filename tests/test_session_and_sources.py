"""Session settings, the shared work folder and the stored log."""

from unittest import mock

import pytest

from pulseboard.operators.ingest import accepted_events
from pulseboard.plans import maintenance, streams
from pulseboard.session import REQUIRED_CONF, checkpoint_root, fresh_dir, prepare
from pulseboard.sources import tables


def test_prepare_sets_utc_and_micros(spark):
    prepare(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_cluster_session_needs_a_shared_folder():
    class Conf:
        def get(self, key, default=None):
            return default

    spark = mock.Mock(conf=Conf())
    spark.sparkContext.master = "spark://host:7077"
    spark.sparkContext._jsc.sc().getCheckpointDir().isDefined.return_value = False
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(spark)


def test_log_stored_as_a_folder_streams_like_a_single_file(spark, data_dir, scratch):
    source = tables.wire_events(spark, str(data_dir / "sf0.001"))
    source.repartition(3).write.parquet(f"{scratch}/wire_events.parquet")
    for folder in (str(data_dir / "sf0.001"), scratch):
        stored = maintenance.ingest_events(spark, folder).count()
        assert stored == accepted_events(source).count() > 0
    expected = {r.action: r["count"] for r in accepted_events(source).groupBy("action").count().collect()}
    assert dict(map(tuple, streams.stream_action_totals(spark, scratch).collect())) == expected
