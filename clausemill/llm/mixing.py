"""Mix sources to target weights by weighted fair queueing. Built-in functions only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.common import typed_literal
from clausemill.llm.relational import (
    enrich_from_lookup,
    alias_columns,
    row_identity,
    with_running_totals,
    salted_join,
    stage_narrow,
)

Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column | str) -> Column:
    """The number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how often, and where in the stream, a mix of ``budget_share`` times the corpus takes each document.

    Each source is a queue of its documents, shuffled anew for each of ``max_epochs`` passes. A document's virtual
    finish time is its queue's size up to it, divided by the source's target. All queues are range-sorted by that
    time and cut off at the budget, so that every stretch of the stream holds the sources in the target shares.

    ``weights`` maps sources to weights (missing ones get 0), or is a sequence that is dealt out, repeating, to the
    sources in code point order, null last. The budget is shared by weight; what a source cannot supply in
    ``max_epochs`` passes is shared again among the others. ``size`` is the word count unless given.

    Returns ``documents`` (``doc_id``, ``source``, ``text``) with ``size``, ``source_size``, ``target``, ``taken``
    (size times draws) and ``positions`` (the draws' places in the stream, from 0). The result depends on the rows
    and ``seed`` alone. A null source is a source, and a null or empty text has size 0. Rows that agree in id,
    source and text, null ids included, all count and are drawn together. Equal finish times are ordered by the
    shuffle. A text of any length is counted and drawn whole. The five columns replace any of the same name, and all
    others stay. An empty table gives no rows.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and a mix needs at least one epoch."
        )
    # A word count follows from the text, so finding a document's row again does not need a second count.
    identity = {**row_identity(), "queue": F.struct("source")} | (
        {} if size is None else {"given_size": size}
    )
    size = (
        F.coalesce(word_count("text") if size is None else size, F.lit(0))
        .cast("long")
        .alias("size")
    )
    units = (
        documents.select(*alias_columns(identity), size)
        .groupBy(*identity, "size")
        .agg(F.sum("size").alias("load"))
    )
    units = stage_narrow(units, "mix-sizes")

    sources = units.groupBy("queue").agg(
        F.sum("load").alias("source_size"), F.count("*").alias("count")
    )
    sources = stage_narrow(_with_weights(sources, weights), "mix-sources")
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = sources.select(
        "queue",
        "source_size",
        _target_size(sources, budget, max_epochs).alias("target"),
    )
    queued = salted_join(units, targets, "queue", "doc_id", counts=sources)

    draws = _sample_within_budget(queued, budget, max_epochs, seed)
    positions = draws.groupBy(*identity).agg(
        F.sort_array(F.collect_list("position")).alias("positions")
    )
    plan = enrich_from_lookup(
        queued,
        positions,
        {name: F.col(name) for name in identity},
        lambda drawn: {
            "positions": F.coalesce(drawn.positions, F.array().cast("array<bigint>"))
        },
    )

    def decisions(planned: Column) -> dict[str, Column]:
        shown = {name: planned[name] for name in ("size", "source_size", "target")}
        return {
            **shown,
            "taken": planned["size"] * F.size(planned.positions),
            "positions": planned.positions,
        }

    return enrich_from_lookup(documents, plan, identity, decisions)


def mixed_stream(mix: DataFrame) -> DataFrame:
    """The rows of ``mix_sources``, once for each draw. Sorting by ``position`` gives the training order."""
    return mix.withColumn("position", F.explode("positions")).drop("positions")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    source = F.col("queue.source")
    if isinstance(weights, Mapping):
        by_name = typed_literal(
            {name: value for name, value in weights.items() if name is not None},
            "map<string, double>",
        )
        weight = F.when(source.isNull(), weights.get(None, 0)).otherwise(
            F.coalesce(by_name[source], F.lit(0))
        )
    else:
        sources = with_running_totals(
            sources, {"place": F.lit(1)}, [source.asc_nulls_last()]
        )
        weight = F.get(
            typed_literal(values, "array<double>"),
            ((F.col("place") - 1) % len(values)).cast("int"),
        )
    # Decimals add up to the same in any order, so that reruns agree to the last bit.
    return sources.withColumn("weight", weight.cast("decimal(28, 14)"))


def _target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Raise the size per unit of weight until the sources that are not used up fill the rest of the budget."""
    supply = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        used_up = supply <= weight.cast("double") * level
        supplied, open_weight = sources.agg(
            F.sum(F.when(used_up, supply)), F.sum(F.when(~used_up, weight))
        ).first()
        raised = (
            (budget - (supplied or 0)) / float(open_weight) if open_weight else level
        )
        if raised <= level:
            return F.least(supply.cast("double"), weight.cast("double") * level)
        level = raised


def _sample_within_budget(
    queued: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    passes = (
        queued.where(F.col("target") > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs))))
        .withColumn(
            "lot",
            F.xxhash64(F.lit(seed), "epoch", "doc_id", "text_hash", "queue", "size"),
        )
    )
    served = with_running_totals(
        passes, {"served": F.col("load")}, ["epoch", "lot", "doc_id"], within=["queue"]
    )
    timed = served.withColumn("finish", F.col("served") / F.col("target")).drop(
        "served", "target", "source_size"
    )
    stream = with_running_totals(
        timed, {"spent": F.col("load"), "place": F.lit(1)}, ["finish", "lot", "doc_id"]
    )
    return stream.where(F.col("spent") <= budget).withColumn(
        "position", F.col("place") - 1
    )
