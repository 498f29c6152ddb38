import pytest


@pytest.fixture(scope="session")
def many_tasks(spark):
    """Return a session without partition coalescing or auto-broadcast joins, so small tables run like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
