"""Test that streaming replays of large tables use at most one state partition per core."""

import pytest

from clausemill.queries import streams
from clausemill.sources.store import StoredTable
from clausemill.sources.tables import Tables


@pytest.fixture
def state_partitions(monkeypatch) -> set[int]:
    """Record the state partition counts of the test's streams, with input tables patched to appear large."""
    partition_counts = set()
    original_result = streams._result

    def record_partition_counts(spark, stream, table):
        result_df = original_result(spark, stream, table)
        partition_counts.update(
            operator.numShufflePartitions
            for operator in stream.lastProgress.stateOperators
        )
        return result_df

    monkeypatch.setattr(Tables, "tasks", lambda tables, name: None)
    monkeypatch.setattr(Tables, "size", lambda tables, name: 1 << 30)
    monkeypatch.setattr(streams, "_result", record_partition_counts)
    return partition_counts


def test_class_counts_have_one_state_partition_per_core(
    spark, odd_folder, state_partitions
):
    streams.stream_class_counts(spark, odd_folder)
    assert state_partitions == {spark.sparkContext.defaultParallelism}


def test_daily_accuracy_has_one_state_partition_per_core(
    spark, odd_folder, state_partitions
):
    streams.stream_daily_accuracy(spark, odd_folder)
    assert state_partitions == {spark.sparkContext.defaultParallelism}


def test_daily_accuracy_does_not_broadcast_gold_answers(spark, odd_folder, monkeypatch):
    plan_lines = []
    original_replace = StoredTable.replace

    def record_plan(table, df, **options):
        plan_lines.extend(
            df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        return original_replace(table, df, **options)

    monkeypatch.setattr(StoredTable, "replace", record_plan)
    streams.stream_daily_accuracy(spark, odd_folder)
    lookup_joins = [
        line for line in plan_lines if "Join " in line and "LeftSemi" not in line
    ]
    assert lookup_joins and all("SortMergeJoin" in line for line in lookup_joins)
