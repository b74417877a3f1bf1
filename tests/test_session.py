import os
import subprocess
import sys
import tempfile
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import sys
    sys.path.insert(0, sys.argv[1])
    from pyspark.sql import SparkSession
    from quarry.session import new_path, work_root

    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
    try:
        work_root(spark)
    except RuntimeError as error:
        print(error)
    spark.sparkContext.setCheckpointDir(sys.argv[2])
    assert new_path(spark, "x").startswith(work_root(spark) + "/quarry/x-")
    """
)


def test_a_session_without_a_shared_folder_is_told_to_set_one():
    # A separate process with an empty configuration folder, so no defaults file names a folder.
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="quarry-noconf-"))
    out = subprocess.run([sys.executable, "-c", SCRIPT, ROOT, tempfile.mkdtemp(prefix="quarry-shared-")], env=env,
                         capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "set spark.checkpoint.dir" in out.stdout


def test_many_rows_are_spread_over_tasks(spark):
    from quarry.session import spread

    one_part = spark.range(0, 1000, 1, 1)
    assert spread(one_part, 1000) is one_part
    parts = spread(one_part, 50).rdd.glom().map(len).collect()
    assert sum(parts) == 1000 and max(parts) <= 100
