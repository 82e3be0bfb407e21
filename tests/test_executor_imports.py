"""Stateful streams must run when executors cannot import this package.

A separate process, started outside the repository with the package only on the
driver's path, runs the since-withdrawal stream and prints the row count.
"""

import os
import subprocess
import sys
import tempfile

from tests.helpers import sf_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from wagerwatch.streaming import jobs
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", {warehouse!r}).getOrCreate())
print("rows", jobs.stream_since_withdrawal_totals(spark, {tables!r}).count())
"""


def test_stream_runs_without_package_on_executors():
    scratch = tempfile.mkdtemp(prefix="exec-", dir="/tmp")
    code = SCRIPT.format(repo=REPO, warehouse=os.path.join(scratch, "wh"), tables=sf_dir("sf0.001"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=scratch, env=env, capture_output=True,
                          text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
    assert "rows " in done.stdout and int(done.stdout.split("rows ")[1].split()[0]) > 0
