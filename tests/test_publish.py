"""Publishing accepted requests as JSON events."""

import json

import scenario
from gamelake.session import apply_json_settings


def test_publish_job_writes_topic_and_quarantine(spark, tmp_path):
    from gamelake.operators import routing
    from gamelake.plans import write_jobs
    apply_json_settings(spark)
    reqs = scenario.requests_df(spark)
    write_jobs.publish_request_events(spark, reqs, str(tmp_path))
    log = spark.read.parquet(str(tmp_path / "topic"))
    assert log.count() == 19
    assert {r.sword_name for r in routing.extract_sword(log).collect()} == {"bigsword1", "smallsword1"}
    rejects = {r.seq: r.reason for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert rejects == scenario.EXPECTED_REJECTS
