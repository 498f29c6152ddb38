from collections import Counter

import pytest

from clausemill.operators import splits
from tests.builders import make_df, collect_tuples

SIZES = {"a": 5_003, "b": 12, "c": 12, "d": 7, "é": 1}


@pytest.fixture(scope="module")
def rows(spark):
    records = [
        (f"{stratum}{i}", stratum)
        for stratum, size in SIZES.items()
        for i in range(size)
    ]
    return make_df(spark, records, "name string, kind string")


def test_validation_rows_are_allocated_by_largest_remainder(rows):
    validation_df = rows.where(
        splits.validation_split(rows, ["name"], "kind") == "validation"
    )
    assert Counter(row.kind for row in validation_df.collect()) == {
        "a": 1_001,
        "b": 3,
        "c": 2,
        "d": 1,
    }


def test_validation_size_is_unaffected_by_float_rounding(spark):
    df = spark.range(100)
    assert (
        df.where(
            splits.validation_split(df, ["id"], share=0.07) == "validation"
        ).count()
        == 7
    )


def test_folds_are_balanced_within_each_stratum_and_overall(rows):
    counts = Counter(
        collect_tuples(
            rows.select("kind", splits.stratified_folds(rows, ["name"], "kind"))
        )
    )
    for strata in [*SIZES, "".join(SIZES)]:
        fold_sizes = [
            sum(counts[stratum, fold] for stratum in strata) for fold in range(5)
        ]
        assert max(fold_sizes) - min(fold_sizes) <= 1
        assert sum(fold_sizes) == sum(SIZES[stratum] for stratum in strata)


@pytest.mark.parametrize("draw", [splits.validation_split, splits.stratified_folds])
def test_split_depends_on_seed_but_not_partitioning(rows, draw):
    def collect_assignments(source_df, seed):
        return collect_tuples(
            rows.withColumn("side", draw(source_df, ["name"], "kind", seed=seed))
        )

    assert (
        collect_assignments(rows.repartition(7), 42)
        == collect_assignments(rows.coalesce(1), 42)
        != collect_assignments(rows, 43)
    )


def test_splits_handle_empty_input(rows):
    empty_df = rows.limit(0)
    split_columns = splits.validation_split(
        empty_df, ["name"]
    ), splits.stratified_folds(empty_df, ["name"], "kind")
    assert empty_df.select(*split_columns).collect() == []
