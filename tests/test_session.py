from clausemill.session import build_session, copy_session
from clausemill.sources.deliveries import stream_deliveries


def test_session_with_modified_static_config_can_be_copied(spark, tmp_path):
    reused_session = build_session(
        settings={"spark.driver.memory": "5g", "spark.sql.ui.retainedExecutions": "7"}
    )
    assert reused_session.conf.get("spark.driver.memory") == "5g"
    assert stream_deliveries(reused_session, str(tmp_path)).isStreaming


def test_copy_session_prefers_existing_config_over_defaults(spark):
    original = spark.newSession()
    original.conf.set("team.name", "legal")
    original.conf.set("spark.sql.shuffle.partitions", "5")
    copy = copy_session(original, {"team.name": "nobody", "team.floor": "3"})
    config_keys = ("team.name", "team.floor", "spark.sql.shuffle.partitions")
    assert [copy.conf.get(key) for key in config_keys] == ["legal", "3", "5"]
    assert original.conf.get("team.floor", None) is None
