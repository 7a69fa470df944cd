"""The shared work folder."""

from __future__ import annotations

from kiln.session import checkpoint_root, run_folder, table_path


def test_checkpoint_root_is_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root
    assert spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")


def test_run_folders_are_unique_and_under_the_root(spark):
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark) + "/job-")
    assert table_path("/data", "links") == "/data/links.parquet"


def test_command_line_runner_resolves_jobs():
    import pytest

    from kiln.__main__ import resolve
    from kiln.plans.catalog import rated_genre_counts
    assert resolve("plans.catalog.rated_genre_counts") is rated_genre_counts
    with pytest.raises(SystemExit):
        resolve("plans.catalog.no_such_job")
