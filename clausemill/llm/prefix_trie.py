"""Prefix trie over conversation turns, used to measure the savings from prefix caching or tree packing.

The result is equivalent to inserting the conversations in id order. Each conversation shares a prefix with earlier
ones up to its exit node, and owns one compacted edge holding its remaining turns. A node is therefore keyed by its
owner (the lowest conversation id that passes through it) and its depth.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clausemill.llm.arrays import with_running_digest
from clausemill.llm.conversations import TURNS_PER_PART, Lane, number_turns, part_index
from clausemill.llm.relational import get_shuffle_partitions, salted_join, stage_narrow
from clausemill.llm.zfast import ZFastTrie
from clausemill.runtime import stage

NODE_KEY = ["conv_id", "depth"]

_EXIT = pa.struct({"matched": pa.int32(), "owner": pa.int64()})
_ID_BLOCK_BITS = 12


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as ``edges`` (one row per conversation) and ``segments`` (the hashed turns along those edges).

    Out of its ``n_turns``, a conversation shares ``shared_turns`` turns and ``shared_chars`` code points with earlier
    ones. Its exit node is (``parent_conv_id``, ``shared_turns``). ``is_leaf`` marks edges that no other edge extends.
    """

    edges: DataFrame
    segments: DataFrame

    def nodes(self) -> DataFrame:
        """Expand the edges to one node per turn and add the root.

        Each node has its key (``conv_id``, ``depth``), ``parent_conv_id``, a conversation count (``n_convs``) and a
        child count (``n_children``). Over its subtree, ``n_leaves`` counts the leaf nodes, and ``saved_tokens`` counts
        the code points saved by storing shared turns once instead of per conversation. ``turn`` and ``role`` come
        from the owner's row that holds the node's text.
        """
        steps = salted_join(self.segments, self.edges, "conv_id", "segment").select(
            "*", F.inline("steps")
        )
        is_shared = F.col("depth") <= F.col("shared_turns")
        prefix_stats = (
            steps.where(is_shared)
            .groupBy("prefix")
            .agg(
                F.expr("count(*) AS visitors"),
                F.expr(
                    "count_if(depth = shared_turns AND depth < n_turns) AS branches"
                ),
                F.expr("count_if(is_leaf) AS leaves"),
                F.expr("sum(shared_chars - chars_so_far + chars) AS saved"),
            )
        )
        expanded = (
            steps.where(~is_shared)
            .join(prefix_stats, "prefix", "left")
            .fillna(0, prefix_stats.columns[1:])
        )
        non_root_nodes = expanded.selectExpr(
            *NODE_KEY,
            "if(depth = shared_turns + 1, parent_conv_id, conv_id) AS parent_conv_id",
            "1 + visitors AS n_convs",
            "int(depth < n_turns) + branches AS n_children",
            "int(is_leaf) + leaves AS n_leaves",
            "saved AS saved_tokens",
            "turn",
            "role",
        )
        root = self.edges.selectExpr(
            "min(conv_id) AS conv_id",
            "0L AS depth",
            "count(*) AS n_convs",
            "count_if(shared_turns = 0 AND n_turns > 0) AS n_children",
            "greatest(count_if(is_leaf), 1) AS n_leaves",
            "sum(shared_chars) AS saved_tokens",
        )
        return non_root_nodes.unionByName(
            root.where("n_convs > 0"), allowMissingColumns=True
        )

    def ends(self) -> DataFrame:
        """Return each conversation id as ``member``, with the ``conv_id`` and ``depth`` of its terminal node."""
        owner_expr = "if(shared_turns < n_turns, conv_id, parent_conv_id) AS conv_id"
        return self.edges.selectExpr(
            "conv_id AS member", owner_expr, "n_turns AS depth"
        )

    def audited_nodes(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the ascending, comma-separated ids ending at each node.

        The ids are concatenated in blocks of bounded size, and the blocks are hashed incrementally.
        """
        id_list = F.array_join(
            F.sort_array(F.collect_list("member")).cast("array<string>"), ","
        ).alias("ids")
        blocks = (
            self.ends()
            .groupBy(*NODE_KEY, F.shiftright("member", _ID_BLOCK_BITS).alias("block"))
            .agg(id_list)
        )
        running_digests = with_running_digest(blocks, NODE_KEY, "block", "ids", ",")
        digests = running_digests.groupBy(*NODE_KEY).agg(
            F.max_by("digest", "block").alias("ends_sha256")
        )
        nodes = self.nodes().join(digests, NODE_KEY, "left")
        return nodes.withColumn(
            "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    batch_size: int = 128,
    segment_turns: int = 64,
    spread_above: int = TURNS_PER_PART,
) -> PrefixTrie:
    """Insert all conversations into a z-fast trie, in batches.

    Every prefix of turns gets a 128-bit hash, and conversations are split into segments of ``segment_turns``. Segments
    that start at different nodes belong to different subtrees, which are built in parallel. Each subtree inserts about
    ``batch_size`` segments per iteration. All its other pending segments are distributed across tasks, find their exit
    nodes by fat binary search, and descend to the smaller subtrees below. The size settings do not affect the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list extra ids, which have no
    turns and end at the root. Rows are ordered by turn, nulls first, and then by role and text. Duplicate rows are
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped.
    Texts are hashed without truncation, other columns are ignored, and empty input produces no nodes.
    """
    if min(batch_size, segment_turns) < 1:
        raise ValueError("Batches and segments cannot be empty.")
    conv_id = F.col("conv_id").cast("long")
    lanes = number_turns(
        turns.select(conv_id, "turn", "role", "text").dropna(subset="conv_id"),
        spread_above,
    )
    segments = stage(
        reduce(
            DataFrame.union, (_build_segments(lane, segment_turns) for lane in lanes)
        ),
        "trie-segments",
    )
    exits = _insert_all(segments, batch_size)
    if conversations is not None:
        exits = exits.unionByName(
            conversations.select(conv_id).dropna(), allowMissingColumns=True
        )
    return PrefixTrie(_build_edges(exits), segments)


def _build_segments(lane: Lane, segment_turns: int) -> DataFrame:
    """Group hashed prefixes into segments. Summing positional turn hashes lets one conversation span many tasks."""
    hashes = {
        half: F.xxhash64(F.lit(half), "place", "role", "text").cast("decimal(19)")
        for half in ("one", "two")
    }
    hashed = lane.turns.withColumns({**hashes, "chars": F.length("text")}).drop("text")
    totals = {
        "sum_one": F.col("one"),
        "sum_two": F.col("two"),
        "chars_so_far": F.col("chars"),
    }
    prefix_sums = Lane(hashed, lane.is_spread).with_totals(totals).turns
    prefix = F.unhex(F.md5(F.concat_ws(",", "sum_one", "sum_two"))).alias("prefix")
    step = F.struct(
        F.col("place").alias("depth"), prefix, "chars", "chars_so_far", "turn", "role"
    )
    segment = part_index(F.col("place"), segment_turns).alias("segment")
    return prefix_sums.groupBy("conv_id", segment).agg(
        F.sort_array(F.collect_list(step)).alias("steps")
    )


def _insert_all(segments: DataFrame, batch_size: int) -> DataFrame:
    """Insert all segments and return the ``conv_id``, ``last_depth`` and ``exit`` of each.

    ``exit`` is null unless the segment shares a turn with an earlier conversation. Each batch advances a pending
    segment by at least one turn, usually to a subtree of its own.
    """
    pending = segments.selectExpr(
        "conv_id",
        "element_at(steps.depth, -1) AS last_depth",
        "CAST(NULL AS struct<shared_turns: bigint, parent_conv_id: bigint, shared_chars: bigint>) AS exit",
        "steps.prefix AS prefixes",
        "steps.chars_so_far AS totals",
    )
    inserted = []
    while True:
        batch_result = stage_narrow(_insert_batch(pending, batch_size), "trie-batch")
        inserted.append(
            batch_result.where("prefixes IS NULL").drop("prefixes", "totals")
        )
        pending = batch_result.where("prefixes IS NOT NULL")
        if pending.isEmpty():
            return reduce(DataFrame.union, inserted)


def _insert_batch(pending: DataFrame, batch_size: int) -> DataFrame:
    """Insert the next batch of every subtree, and trim the matched ``prefixes`` from the deferred segments."""
    assigned = _assign_subtree_partitions(
        pending.withColumn("subtree", F.col("prefixes")[0]), batch_size
    )
    ordered = assigned.repartition("subtree", "share").sortWithinPartitions(
        "subtree", "share", "conv_id"
    )
    schema = StructType(
        [*ordered.schema, *StructType.fromDDL("matched int, owner bigint")]
    )
    exit_expr = """named_struct(
        'shared_turns', last_depth - size(prefixes) + matched, 'parent_conv_id', owner,
        'shared_chars', totals[matched - 1])"""
    tail = "if(waits AND matched < size({0}), slice({0}, matched + 1, size({0})), NULL) AS {0}".format
    matches = ordered.mapInArrow(_find_exits, schema).where("waits OR share = 0")
    columns = (
        "conv_id",
        "last_depth",
        f"if(matched > 0, {exit_expr}, exit) AS exit",
        tail("prefixes"),
        tail("totals"),
    )
    return matches.selectExpr(*columns)


def _assign_subtree_partitions(pending: DataFrame, batch_size: int) -> DataFrame:
    """Flag deferred segments (``waits``) and assign each to one partition (``share``) of its subtree.

    The current batch is replicated to all of the subtree's partitions. In an oversized subtree, the batch ends at the
    first id whose hash is divisible by ``batch_size``, which avoids ranking the rows.
    """
    boundary_id = F.when(
        F.pmod(F.xxhash64("conv_id"), F.lit(batch_size)) == 0, F.col("conv_id")
    )
    sizes = pending.groupBy("subtree").agg(
        F.count("*").alias("count"), F.min(boundary_id).alias("last_id")
    )
    oversized = stage_narrow(
        sizes.where(F.col("count") > batch_size).dropna(), "crowded-subtrees"
    )
    if oversized.isEmpty():
        return pending.withColumns({"waits": F.lit(False), "share": F.lit(0)})
    is_deferred = F.expr("(conv_id > last_id) IS TRUE")
    n_salts = F.least(
        F.ceil(F.coalesce("count", F.lit(1)) / batch_size),
        F.lit(get_shuffle_partitions(pending)),
    ).cast("int")
    salts = F.when(is_deferred, F.array(F.pmod(F.hash("conv_id"), n_salts))).otherwise(
        F.sequence(F.lit(0), n_salts - 1)
    )
    joined = salted_join(
        pending, oversized, "subtree", "conv_id", "left", counts=oversized
    )
    return joined.select(
        *pending.columns, is_deferred.alias("waits"), F.explode(salts).alias("share")
    )


def _find_exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each segment's exit node, holding only one insert batch's trie in memory.

    Deferred segments have higher ids, so they are looked up after that trie is complete.
    """
    current_key = trie = None
    for batch in batches:
        exits = []
        columns = (
            batch[name].to_pylist()
            for name in ("conv_id", "share", "waits", "prefixes")
        )
        for conv_id, salt, is_deferred, prefixes in zip(*columns):
            if (prefixes[0], salt) != current_key:
                current_key = (prefixes[0], salt)
                trie = ZFastTrie()
            exits.append(
                trie.locate(prefixes) if is_deferred else trie.insert(prefixes, conv_id)
            )
        yield pa.record_batch(
            [*batch.columns, *pa.array(exits, _EXIT).flatten()],
            [*batch.schema.names, *_EXIT.names],
        )


def _build_edges(exits: DataFrame) -> DataFrame:
    """Build one edge per conversation, starting at its deepest segment exit, or at the root if it has none."""
    edges = (
        exits.groupBy("conv_id")
        .agg(F.max("last_depth").alias("n_turns"), F.max("exit").alias("exit"))
        .select("conv_id", "n_turns", "exit.*")
        .fillna(0, ["n_turns", "shared_turns", "shared_chars"])
    )
    edges = stage_narrow(edges, "trie-exits")
    has_own_turns = F.col("shared_turns") < F.col("n_turns")
    root_id = edges.agg(F.min("conv_id")).first()[0]
    forks = (
        edges.where(has_own_turns)
        .selectExpr("parent_conv_id AS conv_id", "shared_turns AS n_turns")
        .distinct()
    )
    flagged = edges.join(
        forks.withColumn("fork", F.lit(True)), forks.columns, "left"
    ).withColumns(
        {
            "parent_conv_id": F.coalesce("parent_conv_id", F.lit(root_id)),
            "is_leaf": has_own_turns & F.isnull("fork"),
        }
    )
    return stage_narrow(flagged.drop("fork"), "trie-edges")
