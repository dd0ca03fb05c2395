"""The shared folder: a local session without ``spark.checkpoint.dir`` still runs jobs."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from marquee.storage import cut, shared_dir
assert spark.sparkContext.getCheckpointDir() is None
first = shared_dir(spark)
assert shared_dir(spark) == first
assert cut(spark.range(3), "probe").count() == 3
from marquee import jobs
assert jobs.recommend_for_requests(spark, {tables!r}).count() >= 0
print("ok")
"""


def test_local_session_without_checkpoint_setting(tmp_path, data_root):
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir))
    script = SCRIPT.format(root=str(ROOT), tables=str(data_root / "sf0.001"))
    out = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True, text=True, timeout=600)
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]
