"""Split a corpus into contiguous shards, minimizing the largest shard and keeping identical texts together."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal
from clausemill.llm.relational import (
    alias_columns,
    row_identity,
    with_running_totals,
    unique_column_name,
)
from clausemill.runtime import stage

MAX_SHARDS = 1024
# Boundaries drift by about one group per shard as the capacity converges, so collect roughly
# _DRIFT_MARGIN * shards groups on either side of each boundary.
_DRIFT_MARGIN = 2


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    row_overhead: int = 16,
    group_key: Column | None = None,
) -> DataFrame:
    """Assign each document a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    A document's ``size`` is its UTF-8 byte length plus ``row_overhead``. Documents with the same ``group_key``
    string (the text by default) always share a shard. Groups are sorted by digest, giving a pseudorandom order.
    A binary search finds the minimum capacity at which greedy packing needs at most ``num_shards`` shards, and
    the most balanced boundaries within that capacity are chosen.

    Sorting and running totals are computed in Spark. The driver collects only the largest groups and those near a
    boundary. Their number is quadratic in ``num_shards`` (hence ``MAX_SHARDS``) but independent of corpus size.
    The texts are shuffled once.

    Returns ``documents`` (``doc_id``, ``text``) with ``size``, ``shard`` and ``slot``, which replace columns of the
    same name. All other columns are preserved. A null text or group key is treated as empty. Within a group, slots
    are ordered by id, nulls first, and each duplicate row gets its own slot. With fewer groups than shards, the
    trailing shards are empty. Texts are never split, even if they exceed the target shard size. Empty input
    returns no rows.
    """
    if not 1 <= num_shards <= MAX_SHARDS or row_overhead < 1:
        raise ValueError(
            f"Ask for 1 to {MAX_SHARDS:,} shards and an overhead of at least one byte a row."
        )
    group_key = F.coalesce(F.col("text") if group_key is None else group_key, F.lit(""))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + row_overhead
    key_col = unique_column_name(documents, "own")
    assignment_col = unique_column_name(documents, "place")
    row_keys = {**row_identity(), "digest": F.unhex(F.md5(group_key)), "size": size}
    distinct_rows = (
        documents.select(*alias_columns(row_keys))
        .groupBy(*row_keys)
        .agg(F.count("*").alias("copies"))
    )

    totals = {"end": F.expr("size * copies"), "rows_through": F.col("copies")}
    offsets = with_running_totals(
        distinct_rows, totals, ["digest", "doc_id", "text_hash"]
    )
    offsets = offsets.withColumns(
        {
            "start": F.expr("end - size * copies"),
            "rows_before": F.expr("rows_through - copies"),
        }
    )
    offsets = stage(offsets, "shard-order")
    groups = offsets.groupBy("digest").agg(
        *(F.min(name).alias(name) for name in ("start", "rows_before")),
        *(F.max(name).alias(name) for name in ("end", "rows_through")),
    )
    starts, first_rows = _compute_shard_offsets(
        stage(groups.drop("digest"), "shard-groups"), num_shards
    )

    assigned = offsets.withColumn("shard", _bisect_right(starts, F.col("start")) - 1)
    assigned = assigned.withColumn(
        "slot",
        F.col("rows_before")
        - F.get(typed_literal(first_rows, "array<bigint>"), "shard"),
    )
    lookup = assigned.select(
        F.struct(*row_keys).alias(key_col),
        F.struct("size", "shard", "slot").alias(assignment_col),
    )
    # A single join key with identical types on both sides lets the join and the row_number window share a shuffle.
    keyed = documents.withColumn(
        key_col,
        F.struct(*alias_columns(row_keys)).cast(lookup.schema[key_col].dataType),
    )
    assignment = F.col(assignment_col)
    duplicate_index = (
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)) - 1
    )
    output_columns = {
        "size": assignment["size"],
        "shard": assignment["shard"],
        "slot": assignment["slot"] + duplicate_index,
    }
    return (
        keyed.join(lookup, key_col, "left")
        .withColumns(output_columns)
        .drop(key_col, assignment_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new Parquet directory. File names in each ``shard=N`` sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


class _ShardPlanner:
    """Plan shard boundaries from the groups collected so far, assuming other ranges can be split at any byte.

    This relaxation can only lower the required capacity, so a plan that uses only known group boundaries is optimal.
    """

    def __init__(self, total: int, largest_groups: Sequence[Row]):
        self.total = total
        self.largest = largest_groups
        self.rows_before = {0: 0}
        self._ends: dict[int, int] = {}
        self.learn(largest_groups)

    def learn(self, groups: Iterable[Row]) -> None:
        for group in groups:
            self._ends[group.start] = group.end
            self.rows_before.update(
                {group.start: group.rows_before, group.end: group.rows_through}
            )
        self._starts = sorted(self._ends)

    def plan(self, num_shards: int) -> list[int]:
        """Return the starting byte offset of each non-empty shard."""
        capacity = bisect_left(
            range(self.total + 1),
            True,
            key=lambda capacity: self._fits(capacity, num_shards),
        )
        min_boundaries = [self.total]
        for _ in range(num_shards - 1):
            min_boundaries.append(self._cuts_around(min_boundaries[-1] - capacity)[1])
        starts = [0]
        while starts[-1] < self.total:
            start = starts[-1]
            target = start + self._even_share(start, len(min_boundaries))
            nearest = min(
                (bound for bound in self._cuts_around(target) if bound > start),
                key=lambda bound: abs(bound - target),
            )
            starts.append(
                min(
                    max(nearest, min_boundaries.pop()),
                    self._cuts_around(start + capacity)[0],
                )
            )
        return starts[:-1]

    def _fits(self, capacity: int, num_shards: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset = self._cuts_around(offset + capacity)[0]
        return offset == self.total

    def _cuts_around(self, position: int) -> tuple[int, int]:
        """Return the nearest allowed boundaries at or before, and at or after, ``position``."""
        position = min(max(position, 0), self.total)
        start = self._starts[max(bisect_right(self._starts, position) - 1, 0)]
        return (
            (start, self._ends[start])
            if start < position < self._ends[start]
            else (position, position)
        )

    def _even_share(self, start: int, num_shards: int) -> int:
        """Return the target shard size for the bytes from ``start`` on, giving each oversized group its own shard."""
        remaining_bytes = self.total - start
        for size in (
            group.end - group.start for group in self.largest if group.start >= start
        ):
            if size * num_shards <= remaining_bytes:
                break
            remaining_bytes = remaining_bytes - size
            num_shards = num_shards - 1
        return max(remaining_bytes // num_shards, 1)


def _compute_shard_offsets(
    groups: DataFrame, num_shards: int
) -> tuple[list[int], list[int]]:
    """Return the starting byte offsets and row offsets of the shards."""
    total, num_groups = groups.agg(F.max("end"), F.count("*")).first()
    if not num_groups:
        return [0], [0]
    largest = groups.orderBy(F.col("start") - F.col("end"), "start").take(
        4 * num_shards
    )
    avg_size = (total - sum(group.end - group.start for group in largest)) // max(
        num_groups - len(largest), 1
    )
    planner = _ShardPlanner(total, largest)
    margin = _DRIFT_MARGIN * num_shards * avg_size
    while True:
        starts = planner.plan(num_shards)
        unverified = [start for start in starts if start not in planner.rows_before]
        if not unverified:
            return starts, [planner.rows_before[start] for start in starts]
        is_near_boundary = _bisect_right(
            unverified, F.col("end") + margin
        ) > _bisect_right(unverified, F.col("start") - margin)
        planner.learn(groups.where(is_near_boundary).collect())


def _bisect_right(sorted_values: Sequence[int], position: Column) -> Column:
    """Count the values less than or equal to ``position`` using binary search."""
    values = typed_literal(list(sorted_values), "array<bigint>")
    steps = typed_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))],
        "array<int>",
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda count, step: F.when(
            F.get(values, count + step - 1) <= position, count + step
        ).otherwise(count),
    )
