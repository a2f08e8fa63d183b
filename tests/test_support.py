"""Tests for the helpers that collect Spark metrics in other tests."""

from __future__ import annotations

from pyspark.status import StatusTracker

from tests.support import measured_work


def test_measured_work_tolerates_eviction_of_skipped_stage(spark, monkeypatch):
    original_get_job_info = StatusTracker.getJobInfo

    def get_job_info_with_evicted_stage(tracker, job_id):
        job_info = original_get_job_info(tracker, job_id)
        return job_info._replace(stageIds=[*job_info.stageIds, 2**31 - 1])

    # Simulate a stage that Spark still reports but evicts before its metrics are requested.
    monkeypatch.setattr(StatusTracker, "getJobInfo", get_job_info_with_evicted_stage)
    monkeypatch.setattr(StatusTracker, "getStageInfo", lambda tracker, stage_id: True)
    with measured_work(spark) as metrics:
        spark.range(100).repartition(2).collect()
    assert metrics["rows_shuffled"] == 100
