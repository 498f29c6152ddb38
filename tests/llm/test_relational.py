import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from clausemill.llm.components import connected_components
from clausemill.llm.relational import (
    with_storage_position,
    with_running_totals,
    salted_join,
    split_by_ids,
)
from clausemill.runtime import stage
from tests.llm.builders import smallest_reachable, table


def test_running_totals_carry_across_range_partitions(many_tasks):
    rows = [(n, "hot" if n % 3 else [None, "cold"][n % 2], n % 7) for n in range(3000)]
    df = table(many_tasks, rows, "n long, name string, size long")
    actual = {
        row.n: row.total
        for row in with_running_totals(
            df, {"total": F.col("size")}, ["n"], ["name"]
        ).collect()
    }
    for name in ("hot", "cold", None):
        group_rows = [row for row in rows if row[1] == name]
        assert [actual[n] for n, _, _ in group_rows] == list(
            accumulate(size for _, _, size in group_rows)
        )


def test_salted_join_spreads_hot_key_across_partitions(many_tasks):
    skewed_df = many_tasks.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    joined_df = salted_join(
        skewed_df,
        skewed_df.groupBy("key").agg(F.min("id").alias("first_id")),
        "key",
        "id",
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.col("first_id") == 0))
        .collect()
    )
    assert (
        sum(row[1] for row in partition_counts) == 30_000
        and sum(row[2] for row in partition_counts) == 10_000
    )
    assert max(row[2] for row in partition_counts) < 3_000


def test_storage_position_preserves_sort_order(many_tasks):
    increasing_width_df = many_tasks.range(3000).withColumn(
        "file", F.repeat(F.md5(F.expr("string(id)")), F.expr("int(id)"))
    )
    sorted_df = increasing_width_df.repartition(5).orderBy("id")
    for df in (stage(sorted_df, "sorted"), sorted_df):
        assert sorted(map(tuple, with_storage_position(df, "id").collect())) == [
            (n, n) for n in range(3000)
        ]


@pytest.mark.parametrize(("max_words", "most_others"), [(10_000, 1500), (8, 45_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_others
):
    candidates_df, unmatched_df = split_by_ids(
        spark.range(50_000), "id", spark.range(0, 50_000, 10), max_words
    )
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.col("id") % 10 == 0), F.count_if(F.col("id") % 10 > 0)
    ).first()
    assert (
        true_positives == 5000
        and false_positives <= most_others
        and unmatched_df.count() == 45_000 - false_positives
    )


@pytest.mark.parametrize("links_per_task", [200, 10_000])
def test_connected_components_handles_chains_stars_and_loops(
    many_tasks, links_per_task
):
    chain = random.Random(0).sample(range(-300, 300), 600)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (8001, 8000),
        (8000, 8001),
    ]
    edges_df = table(
        many_tasks, [*edges, (7000, 7000)], "one long, other long"
    ).repartition(8)
    components_df = connected_components(edges_df, links_per_task)
    assert dict(components_df.collect()) == smallest_reachable(
        {node for edge in edges for node in edge}, edges
    )


def test_empty_edge_table_yields_no_components(spark):
    assert connected_components(table(spark, [], "one long, other long")).isEmpty()
