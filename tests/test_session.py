"""Where jobs put their output when the session names no checkpoint folder."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
from encore.session import checkpoint_root, work_path
first = checkpoint_root(spark)
assert first == checkpoint_root(spark)
assert work_path(spark, "x").startswith(first + "/x-")
assert spark.range(3).checkpoint().count() == 3
print("fallback-ok")
"""


def test_checkpoint_folder_fallback():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="encore-empty-conf-"))
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], env=env, capture_output=True,
                          text=True, timeout=300)
    assert "fallback-ok" in done.stdout, done.stderr[-2000:]
