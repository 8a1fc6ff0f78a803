"""The shared work folder comes from the session's checkpoint setting."""

from fencepost.session import run_folder, work_root


def test_work_root_reads_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert work_root(spark) == configured
    assert spark.sparkContext.getCheckpointDir() is not None


def test_each_run_gets_its_own_folder(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(work_root(spark) + "/job/")
