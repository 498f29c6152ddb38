"""Number and chunk the turns of arbitrarily long conversations, using only built-in Spark functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausemill.llm.relational import with_running_totals, get_shuffle_partitions

TURNS_PER_PART = 1024
# Range partitioning collects sampled keys on the driver, so only this many characters of a text go into the key.
_STEERING_CHARS = 32


@dataclass(frozen=True)
class Lane:
    """Complete conversations that share a query plan: each runs in one task, or across many if ``is_spread``."""

    turns: DataFrame
    is_spread: bool

    def with_totals(
        self,
        values: Mapping[str, Column],
        order_by: Sequence = ("place",),
        range_keys: Sequence | None = None,
    ) -> "Lane":
        """Add a running total of each value per conversation, including the current turn."""
        if self.is_spread:
            return Lane(
                with_running_totals(
                    self.turns, values, order_by, ["conv_id"], range_keys
                ),
                True,
            )
        window = (
            Window.partitionBy("conv_id")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return Lane(
            self.turns.withColumns(
                {name: F.sum(value).over(window) for name, value in values.items()}
            ),
            False,
        )


def number_turns(
    turns: DataFrame, skew_threshold: int = TURNS_PER_PART, nulls_first: bool = True
) -> list[Lane]:
    """Return lanes with ``conv_id``, ``turn``, ``role``, ``text`` and ``place`` (1-based row number per conversation).

    Rows are ordered by turn, role and text, with null roles and texts replaced by empty strings. If any
    conversation has more than ``skew_threshold`` rows, a second lane holds the longest ones, at most one per shuffle
    partition. This bounds the list of collected ids and ensures that no conversation in the first lane exceeds the
    average partition size.
    """
    df = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    )
    oversized = df.groupBy("conv_id").count().where(F.col("count") > skew_threshold)
    skewed_ids = {
        row.conv_id
        for row in oversized.orderBy(F.desc("count"), "conv_id").take(
            get_shuffle_partitions(df)
        )
    }
    is_skewed = F.coalesce(F.col("conv_id").isin(skewed_ids - {None}), F.lit(False))
    is_skewed = is_skewed | F.isnull("conv_id") if None in skewed_ids else is_skewed
    lanes = [Lane(df.where(~is_skewed), False), Lane(df.where(is_skewed), True)][
        : 2 if skewed_ids else 1
    ]

    order_by = [
        F.asc_nulls_first("turn") if nulls_first else F.asc_nulls_last("turn"),
        "role",
    ]
    range_keys = [*order_by, F.left("text", F.lit(_STEERING_CHARS))]
    return [
        lane.with_totals({"place": F.lit(1)}, [*order_by, "text"], range_keys)
        for lane in lanes
    ]


def part_index(row_number: Column, turns_per_part: int) -> Column:
    return F.floor((row_number - 1) / turns_per_part)


def group_into_parts(
    numbered_turns: DataFrame, turns_per_part: int, *fields: str
) -> DataFrame:
    """Return one row per ``conv_id`` and 0-based ``part``, with ``fields`` collected into an ordered ``turns`` array.

    ``before`` and ``after`` hold the ``turn`` and ``role`` of the rows adjacent to the part, and are null at the
    conversation's ends. This makes logic that compares adjacent turns independent of the part boundaries.
    """
    prev_part, row_part, next_part = (
        part_index(F.greatest(F.col("place") + offset, F.lit(1)), turns_per_part)
        for offset in (-1, 0, 1)
    )
    part = F.col("part")
    neighbour = F.struct("turn", "role")
    return (
        numbered_turns.withColumn("part", F.explode(F.sequence(prev_part, next_part)))
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(
                F.collect_list(F.when(part == row_part, F.struct("place", *fields)))
            ).alias("turns"),
            F.max(F.when(part > row_part, neighbour)).alias("before"),
            F.max(F.when(part < row_part, neighbour)).alias("after"),
        )
        .where(F.size("turns") > 0)
    )
