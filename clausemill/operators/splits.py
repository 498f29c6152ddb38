"""Deterministic train/validation splits and folds of exact sizes.

Each row is assigned a hash of the seed and its key. A split orders each stratum by hash and divides it
at exact ranks. The hashes at those ranks are found from a histogram of hash prefixes, so no
stratum needs a full sort. Each function returns a column that compares a row's hash with
those cutoffs. It applies to any table that has the key, without a join or a shuffle, and is independent
of row order and partitioning. The input is scanned twice, so materialize it if it is expensive to compute.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal, let
from clausemill.runtime import collect_bounded

SEED = 42
VALIDATION_SHARE = 0.2
NUM_FOLDS = 5
TRAIN, VALIDATION = "train", "validation"

_PREFIX_DIGITS = 3
_MAX_STRATA = 1_000


def validation_split(
    rows: DataFrame,
    key: Sequence[Column | str],
    stratum: str | None = None,
    share: float = VALIDATION_SHARE,
    seed: int = SEED,
) -> Column:
    """Assign ``ceil(share * n)`` of the n rows to ``validation`` and the rest to ``train``. Keys must be unique.

    If ``stratum`` is given, the split is stratified by that column, which must hold non-null strings.
    """
    if not 0 < share < 1:
        raise ValueError(f"The validation share must lie between 0 and 1, not {share}.")
    row_hash = _seeded_hash(key, seed)
    stratum_col = F.col(stratum) if stratum else F.lit("")

    def get_cutoff_ranks(sizes: Mapping[str, int]) -> dict[str, list[int]]:
        return {
            name: [quota]
            for name, quota in _allocate_validation_quotas(sizes, share).items()
            if quota
        }

    _, cutoffs = _find_cutoffs(rows, row_hash, stratum_col, get_cutoff_ranks)
    cutoff = F.get(typed_literal(cutoffs, "map<string, array<string>>")[stratum_col], 0)
    return F.when(row_hash <= cutoff, VALIDATION).otherwise(TRAIN)


def grouped_split(
    rows: DataFrame, share: float = VALIDATION_SHARE, seed: int = SEED
) -> Column:
    """Split like ``validation_split``, but grouped by title, so that no contract appears in both splits.

    An article with a null title forms its own group.
    """
    untitled_article = F.when(F.col("title").isNull(), F.col("article_id"))
    groups = rows.select("title", untitled_article.alias("article_id")).distinct()
    return validation_split(
        groups,
        [F.col("title").isNull(), "title", untitled_article],
        share=share,
        seed=seed,
    )


def stratified_folds(
    rows: DataFrame,
    key: Sequence[Column | str],
    stratum: str,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> Column:
    """Assign each row a 0-based fold index. Fold sizes differ by at most 1, within each stratum and overall."""
    if folds < 2:
        raise ValueError("There must be at least 2 folds.")
    row_hash = _seeded_hash(key, seed)
    stratum_col = F.col(stratum)

    def get_cutoff_ranks(sizes: Mapping[str, int]) -> dict[str, list[int]]:
        return {
            name: list(
                accumulate(
                    size // folds + (bucket < size % folds)
                    for bucket in range(folds - 1)
                )
            )
            for name, size in sizes.items()
        }

    sizes, cutoffs = _find_cutoffs(rows, row_hash, stratum_col, get_cutoff_ranks)
    # A stratum's larger buckets come first. Offset each stratum so that they are assigned to folds round-robin.
    fold_offsets = {
        name: offset % folds
        for name, offset in zip(sizes, accumulate(sizes.values(), initial=0))
    }
    stratum_cutoffs = typed_literal(cutoffs, "map<string, array<string>>")[stratum_col]
    bucket = let(
        row_hash,
        lambda hash_value: F.size(
            F.filter(stratum_cutoffs, lambda cutoff: cutoff < hash_value)
        ),
    )
    return (
        typed_literal(fold_offsets, "map<string, int>")[stratum_col] + bucket
    ) % folds


def _seeded_hash(key: Sequence[Column | str], seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(seed), *key))


def _allocate_validation_quotas(
    sizes: Mapping[str, int], share: float
) -> dict[str, int]:
    """Allocate validation rows across strata by the largest remainder method, breaking ties by name."""
    total = sum(sizes.values())
    n_validation = math.ceil(Fraction(str(share)) * total)
    quotas = {name: size * n_validation // total for name, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda name: (-(sizes[name] * n_validation % total), name)
    )
    for name in by_remainder[: n_validation - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def _find_cutoffs(
    rows: DataFrame,
    row_hash: Column,
    stratum_col: Column,
    get_cutoff_ranks: Callable[[Mapping[str, int]], Mapping[str, list[int]]],
) -> tuple[dict[str, int], dict[str, list[str]]]:
    """Return each stratum's size and its hashes at the requested 1-based ranks, both keyed by stratum name."""
    hashes = rows.select(stratum_col.alias("stratum"), row_hash.alias("ticket"))
    hashes = hashes.withColumn("prefix", F.substring("ticket", 1, _PREFIX_DIGITS))
    prefix_counts = hashes.groupBy("stratum", "prefix").count()
    histogram = collect_bounded(
        prefix_counts, _MAX_STRATA * 16**_PREFIX_DIGITS, "histogram bars"
    ).to_pandas()
    bins = dict(list(histogram.sort_values("prefix").groupby("stratum")))
    sizes = {
        name: int(stratum_bins["count"].sum()) for name, stratum_bins in bins.items()
    }

    targets = []
    for name, ranks in get_cutoff_ranks(sizes).items():
        offsets = np.concatenate([[0], bins[name]["count"].cumsum()])
        for rank in ranks:
            bin_idx = offsets.searchsorted(rank) - 1
            targets.append(
                {
                    "stratum": name,
                    "prefix": bins[name]["prefix"].iloc[bin_idx],
                    "place": rank - offsets[bin_idx],
                }
            )
    if not targets:
        return sizes, {}

    targets_df = F.broadcast(
        rows.sparkSession.createDataFrame(pa.Table.from_pylist(targets))
    )
    rank_in_bin = F.row_number().over(
        Window.partitionBy("stratum", "prefix").orderBy("ticket")
    )
    ranked = hashes.join(targets_df, ["stratum", "prefix"], "left_semi").withColumn(
        "place", rank_in_bin
    )
    cutoffs = {}
    for row in ranked.join(targets_df, ["stratum", "prefix", "place"]).collect():
        cutoffs.setdefault(row.stratum, []).append(row.ticket)
    return sizes, cutoffs
