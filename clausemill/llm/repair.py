"""Repair conversation structure with minimum-cost edits, found by weighted CYK parsing."""

from collections.abc import Iterable
from functools import reduce
from string import whitespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausemill.functions.batches import batch_udf
from clausemill.functions.common import ordered_concat
from clausemill.llm import cyk
from clausemill.llm.arrays import with_running_digest
from clausemill.llm.conversations import (
    TURNS_PER_PART,
    Lane,
    group_into_parts,
    number_turns,
    part_index,
)
from clausemill.llm.relational import enrich_from_lookup, stage_narrow
from clausemill.runtime import stage

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
SENTENCE_ENDS = ".!?"

_CELL_SCHEMA = "array<struct<symbol: string, cost: bigint, audit: string>>"
_CELL_TYPE = pa.list_(
    pa.struct({"symbol": pa.string(), "cost": pa.int64(), "audit": pa.string()})
)


def repair_conversations(
    turns: DataFrame,
    costs: cyk.EditCosts = cyk.EditCosts(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Edit each conversation into an optional system turn followed by user/assistant pairs, or delete all its turns.

    A row's fault is the first that applies: ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text as an
    earlier row) or ``truncated`` (does not end in ``.``, ``!`` or ``?``). Blank and duplicate rows must be deleted.
    The edits are Keep, Rerole, Delete and Insert, which adds an empty turn. Roles are matched by their first letter.
    Cost ties are broken by the ASCII order of ``audit``, the sequence of the edits' initials.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns a row for each ``conv_id`` and ``part`` of
    ``turns_per_part`` input rows, with ``is_last``, the repaired ``turns``, the ``audit``, the ``cost``, the fault
    counts, ``gaps`` (skipped turn numbers) and ``illegal`` (invalid role transitions). Parts are parsed in parallel
    and their CYK cells are merged by tree reduction, so the repair is globally optimal for any conversation length.

    Rows are ordered by turn, nulls first, and then by role and text. A null role or text is treated as empty, and rows
    with a null ``conv_id`` form one conversation. Text is never truncated, other columns are ignored, and empty input
    produces no rows.
    """
    if turns_per_part < 2:
        raise ValueError("A part must hold at least two turns.")
    parser = cyk.Parser(costs)

    def parse(spans: pa.Array) -> pa.Array:
        return _cells_to_arrow(map(parser.parse, spans.to_pylist()))

    lanes = number_turns(turns, turns_per_part)
    fields = ("turn", "role", "text", "fault")
    parts = (
        group_into_parts(_with_faults(lane, turns_per_part), turns_per_part, *fields)
        for lane in lanes
    )
    parsed = reduce(DataFrame.union, parts).withColumn(
        "cell", batch_udf(parse, _CELL_SCHEMA, 1024)(_terminals())
    )
    if any(lane.is_spread for lane in lanes):
        derivations = _with_derivations(
            stage(parsed, "parsed-parts"), fan_in=turns_per_part
        )
    else:
        derivations = parsed.withColumn(
            "derivation", _cell_entry(F.lit(cyk.START_SYMBOL))
        )
    return derivations.select(
        "conv_id",
        "part",
        F.isnull("after").alias("is_last"),
        *(
            count.cast("long").alias(name)
            for name, count in _diagnostic_columns().items()
        ),
        "derivation.cost",
        "derivation.audit",
        _apply_edits(F.col("turns"), F.col("derivation")).alias("turns"),
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Explode the output of ``repair_conversations`` to one row per turn, with its ``edit`` and ``original_turn``.

    ``turn`` is renumbered consecutively from 0. The per-conversation window sums only one count per part.
    """
    offset_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    repairs = stage(repairs, "repairs")
    sizes = repairs.select("conv_id", "part", F.size("turns").alias("size"))
    offsets = sizes.withColumn("offset", F.sum("size").over(offset_window)).where(
        "part > 0"
    )
    keys = {name: F.col(name) for name in ("conv_id", "part")}
    later_parts = enrich_from_lookup(
        repairs.where("part > 0"), offsets, keys, lambda row: {"offset": row.offset}
    )
    all_parts = (
        repairs.where("part = 0")
        .withColumn("offset", F.lit(0).cast("long"))
        .unionByName(later_parts)
    )
    exploded = all_parts.select(
        "conv_id", "offset", F.posexplode("turns").alias("place", "repaired")
    )
    return exploded.selectExpr("conv_id", "offset + place AS turn", "repaired.*")


def audit_repairs(repairs: DataFrame) -> DataFrame:
    """Return each conversation's ``COUNTS``, ``audit`` and ``repaired_sha256``, a digest of its ``role:text`` lines.

    Single-part conversations are hashed in place. Longer ones are hashed incrementally, part by part.
    """
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat_ws(":", turn.role, turn.text)), "\n"
    )
    is_single_part = F.col("is_last") & (F.col("part") == 0)
    columns = {
        "whole_digest": F.when(is_single_part, F.sha2(lines, 256)),
        "lines": F.when(is_single_part, "").otherwise(lines),
    }
    digests = with_running_digest(
        repairs.withColumns(columns).drop("turns"), ["conv_id"], "part", "lines", "\n"
    )
    return digests.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in COUNTS),
        ordered_concat("", "audit", ["part"]).alias("audit"),
        F.max_by(F.coalesce("whole_digest", "digest"), "part").alias("repaired_sha256"),
    )


def _with_faults(lane: Lane, turns_per_part: int) -> DataFrame:
    """Add the ``fault`` column.

    For conversations spread across tasks, only a turn's first occurrence in each part is compared across parts.
    """

    def has_prior_duplicate(*within: Column | str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy("conv_id", "role", "text", *within).orderBy("place")
            )
            > 1
        )

    rows = lane.turns
    is_duplicate = has_prior_duplicate()
    if lane.is_spread:
        part = part_index(F.col("place"), turns_per_part)
        rows = rows.withColumn("repeated_in", F.when(has_prior_duplicate(part), part))
        is_duplicate = F.isnotnull("repeated_in") | has_prior_duplicate("repeated_in")
    last_char = F.substring(F.rtrim("text", F.lit(whitespace)), -1, 1)
    fault = (
        F.when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*SENTENCE_ENDS), TRUNCATED)
    )
    return rows.withColumn("fault", fault)


def _role_initial(role: Column) -> Column:
    return F.substring(role, 1, 1)


def _terminals() -> Column:
    """Encode a part as a string of terminal symbols for the parser."""

    def to_terminal(turn: Column) -> Column:
        role = F.when(
            _role_initial(turn.role).isin(*cyk.ROLE_INITIALS), _role_initial(turn.role)
        ).otherwise(cyk.OTHER_ROLE)
        return (
            F.when(turn.fault.isNull(), role)
            .when(turn.fault == TRUNCATED, F.upper(role))
            .otherwise(cyk.DOOMED)
        )

    begin = F.when(F.isnull("before"), cyk.BEGIN)
    end = F.when(F.isnull("after"), cyk.END)
    return F.concat_ws("", begin, F.transform("turns", to_terminal), end)


def _diagnostic_columns() -> dict[str, Column]:
    def sum_adjacent_pairs(field: str, metric) -> Column:
        """Sum ``metric`` over pairs of consecutive rows where ``field`` is non-null in both."""
        values = F.col("turns")[field]
        pair_metrics = F.zip_with(
            F.array_prepend(values, F.col("before")[field]), values, metric
        )
        return F.aggregate(
            F.array_compact(pair_metrics), F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    def is_illegal(previous: Column, role: Column) -> Column:
        return (
            ~F.concat(_role_initial(previous), _role_initial(role)).isin(cyk.ROLE_PAIRS)
        ).cast("int")

    def count_faults(fault: str) -> Column:
        return F.size(F.filter("turns.fault", lambda turn_fault: turn_fault == fault))

    return {
        "gaps": sum_adjacent_pairs(
            "turn", lambda previous, turn: F.greatest(turn - previous - 1, F.lit(0))
        ),
        **{fault: count_faults(fault) for fault in FAULTS},
        "illegal": sum_adjacent_pairs("role", is_illegal),
    }


def _with_derivations(spans: DataFrame, fan_in: int) -> DataFrame:
    """Add ``derivation`` to staged spans: the ``cell`` entry used by the conversation's minimum-cost parse.

    Spans that cover only part of a conversation are merged ``fan_in`` at a time. The resulting parent spans are solved
    recursively, and their derivations determine the nonterminal of each child span.
    """

    def merge_spans(groups: pa.Array) -> pa.Array:
        def to_compact_cell(entries: list[dict]) -> cyk.Cell:
            return cyk.compact_cell(
                {entry["symbol"]: (entry["cost"], entry["audit"]) for entry in entries}
            )

        return _cells_to_arrow(
            cyk.join_cells(list(map(to_compact_cell, cells)))
            for cells in groups.to_pylist()
        )

    is_complete = (F.col("part") == 0) & F.array_contains(
        "cell.symbol", cyk.START_SYMBOL
    )
    complete = spans.where(is_complete).withColumn(
        "derivation", _cell_entry(F.lit(cyk.START_SYMBOL))
    )
    if (partial := spans.where(~is_complete)).isEmpty():
        return complete
    cells = F.sort_array(F.collect_list(F.struct("part", "cell")))["cell"].alias(
        "cells"
    )
    groups = partial.groupBy(
        "conv_id", F.floor(F.col("part") / fan_in).alias("group")
    ).agg(cells)
    merged_cell = batch_udf(merge_spans, _CELL_SCHEMA, batch_size=1)("cells").alias(
        "cell"
    )
    parents = groups.select("conv_id", F.col("group").alias("part"), merged_cell)
    symbols = F.posexplode(
        F.regexp_extract_all("derivation.audit", F.lit(".(..)"))
    ).alias("child", "symbol")
    selected = _with_derivations(stage_narrow(parents, "parsed-spans"), fan_in).select(
        "conv_id", "part", symbols
    )
    selected = selected.withColumn("part", F.col("part") * fan_in + F.col("child"))
    keys = {name: F.col(name) for name in ("conv_id", "part")}
    return complete.union(
        enrich_from_lookup(
            partial, selected, keys, lambda row: {"derivation": _cell_entry(row.symbol)}
        )
    )


def _cell_entry(symbol: Column) -> Column:
    return F.filter("cell", lambda entry: entry.symbol == symbol)[0]


def _apply_edits(turns: Column, derivation: Column) -> Column:
    """Apply the edit script in ``audit``. New roles alternate backwards from the derivation's final role."""
    audit = derivation.audit
    ends_with_user = derivation.symbol.endswith("u")

    def count_edits_except(edits: Column, excluded: str) -> Column:
        return F.octet_length(F.replace(edits, F.lit(excluded)))

    def apply_edit(edit: Column, index: Column) -> Column:
        source = F.when(
            edit != "I", F.get(turns, count_edits_except(F.left(audit, index), "I"))
        )
        is_user = (
            count_edits_except(F.substr(audit, index + 2), "D") % 2 == 0
        ) == ends_with_user
        return F.struct(
            F.when(edit == "K", source.role)
            .when(is_user, "user")
            .otherwise("assistant")
            .alias("role"),
            F.coalesce(source.text, F.lit("")).alias("text"),
            edit.alias("edit"),
            source.turn.alias("original_turn"),
        )

    return F.filter(
        F.transform(F.split(audit, ""), apply_edit), lambda turn: turn.edit != "D"
    )


def _cells_to_arrow(cells: Iterable[cyk.Cell]) -> pa.Array:
    return pa.array(
        [[(symbol, *entry) for symbol, entry in cell.items()] for cell in cells],
        _CELL_TYPE,
    )
