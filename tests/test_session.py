"""Where job outputs go: the session's checkpoint folder, one fresh folder per run."""

from pricemarts.session import JOB_CONF, new_run_dir, shared_root


def test_outputs_go_below_the_checkpoint_folder(spark):
    root = shared_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == named.rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first != second and first.startswith(f"{root}/pricemarts/job/")


def test_job_settings_are_applied(spark):
    for key, value in JOB_CONF.items():
        assert spark.conf.get(key) == value
