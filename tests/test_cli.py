"""The command line runs jobs and the ingest stream."""

import os
import shutil

from pulseboard import cli
from pulseboard.operators import ingest
from pulseboard.sources import tables


def test_run_writes_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "mix")
    cli.main(["run", "action_mix", "--tables", str(data_dir / "sf0.001"), "--as-of", "2024-03-10 21:00:00",
              "--out", out])
    assert spark.read.parquet(out).count() > 0
