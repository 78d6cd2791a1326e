"""Tests for the shared staging directory and concurrent Spark actions."""

from threading import Barrier

import pytest

from lotbook import session
from tests.support import Stop, collect_tuples


def test_staging_cleans_up_only_its_own_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    staged_df = session.staged(spark.range(2))
    with pytest.raises(Stop), session.staging(spark) as stage:
        assert stage(spark.range(3)).count() == 3
        raise Stop
    assert len(list((tmp_path / "lotbook").iterdir())) == 1
    assert sorted(collect_tuples(staged_df)) == [(0,), (1,)]


def test_actions_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)
    job_groups = []

    def record_job_group():
        barrier.wait()
        job_groups.append(sc.getLocalProperty("spark.jobGroup.id"))

    def fail():
        raise Stop

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(Stop):
            session.execute_concurrently(
                spark, fail, record_job_group, record_job_group
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_groups == ["nightly"] * 2
