"""Sessions on a plain Spark installation, without any configuration file."""

from __future__ import annotations

import os
import subprocess
import sys

SCRIPT = """
from slotwise.session import ensure_checkpoint_dir, local_session, scratch_path
spark = local_session(cores=1, shuffle_partitions=1)
assert ensure_checkpoint_dir(spark) == spark.sparkContext.getCheckpointDir()
assert spark.range(3).checkpoint().count() == 3
spark.range(3).write.parquet(scratch_path(spark, "numbers"))
"""


def test_a_session_without_configuration_has_a_checkpoint_folder(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2_000:]
