"""Cluster near-duplicate embeddings with an epsilon grid order join (Boehm et al., SIGMOD 2001)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausemill.functions.batches import flatten_lists
from clausemill.functions.vectors import is_searchable
from clausemill.llm.arrays import positions_in_runs, with_arrow_columns
from clausemill.llm.components import connected_components, union_sets
from clausemill.llm.relational import (
    enrich_from_lookup,
    with_running_totals,
    salted_join,
    stage_narrow,
)
from clausemill.llm.shelf import Shelf
from clausemill.runtime import stage

# PCA uses only this many leading dimensions, to bound the covariance matrix. The result is correct for any axes.
_MAX_AXIS_COMPONENTS = 1024
_FAN_OUT_BITS = 3
_LEAF_ROWS = 256
_ROUNDING_MARGIN = 1e-6
_EDGES_SCHEMA = (
    "point struct<one: long, two: long>, first_id long, root_id long, partners long"
)


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.98,
    grid_dimensions: int = 8,
    block_rows: int = 4096,
) -> DataFrame:
    """Find connected components, linking vectors with the same ``label`` and cosine similarity >= ``threshold``.

    Unit vectors are projected onto the corpus's leading principal axes, which never increases a distance, and
    sorted by grid cell. The cell width is epsilon, the maximum distance between linked vectors. Intervals of that
    order are joined recursively, pruning pairs whose bounding boxes are too far apart: in Spark down to blocks of
    ``block_rows``, and within tasks below that. A task holds one block and reads its neighbouring blocks from shared
    storage one at a time, so shuffle size scales with the number of vectors rather than block pairs. Cosine
    similarities are exact, in double precision. Tasks return counts and a spanning forest instead of pairs, and
    identical vectors are deduplicated before comparison.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Returns ``vec_id``, ``n_links`` (number of other rows
    linked directly), ``component_id`` (smallest reachable id) and ``kept`` for each row. Rows with a null id or label,
    and vectors that are null, empty, zero or contain a null or non-finite value, are never linked; nor are vectors of
    different lengths. Duplicate rows link to each other, and rows with the same id share a component. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not -1 < threshold < 1 or min(grid_dimensions, block_rows) < 1:
        raise ValueError(
            "The threshold must lie between -1 and 1, and all sizes must be positive."
        )
    epsilon = math.sqrt(2 - 2 * threshold) + _ROUNDING_MARGIN
    df = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    length = F.array_size("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_searchable("embedding", length)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(field), "label", length, "embedding").alias(field)
            for field in ("one", "two")
        )
    )
    df = df.withColumn("point", F.when(is_valid, digest))

    points = (
        df.where(is_valid)
        .groupBy(
            "point",
            F.struct("label", length.alias("length")).alias("space"),
            "embedding",
        )
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("count"))
    )
    points = stage(points, "distinct-vectors")
    ordered = stage_narrow(
        _with_grid_order(points, grid_dimensions, epsilon, block_rows), "grid-order"
    )
    block_pairs = stage_narrow(
        _find_candidate_block_pairs(ordered, grid_dimensions, epsilon).where(
            "left < right"
        ),
        "close-blocks",
    )
    blocks = ordered.join(points.drop("space"), "point")
    edges = stage(_join_blocks(blocks, block_pairs, threshold, epsilon), "vector-links")

    neighbour_counts = edges.groupBy("point").agg(F.sum("partners").alias("partners"))
    degrees = points.join(neighbour_counts, "point", "left").select(
        "point",
        "first_id",
        (F.col("count") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
    )
    members = df.select("point", "vec_id").dropna().distinct()
    members = salted_join(
        members, degrees.where("n_links > 0"), "point", "vec_id", counts=points
    )
    members = stage_narrow(members, "linked-vectors")
    components = connected_components(
        members.select("vec_id", "first_id").union(edges.select("first_id", "root_id"))
    )

    join_keys = {name: F.col(name) for name in ("point", "vec_id")}
    df = enrich_from_lookup(
        df,
        members,
        join_keys,
        lambda member: {"n_links": F.coalesce(member.n_links, F.lit(0))},
    )
    df = enrich_from_lookup(
        df,
        components,
        {"node": F.col("vec_id")},
        lambda node: {"component_id": F.coalesce(node.component, "vec_id")},
    )
    return df.select(
        "vec_id",
        "n_links",
        "component_id",
        F.expr("vec_id <=> component_id").alias("kept"),
    )


def _unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize the vectors and return them as a matrix, truncated or zero-padded to ``width`` columns."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    values = values / np.repeat(
        np.maximum.reduceat(np.abs(values), offsets[:-1]), lengths
    ).astype(np.float64)
    values /= np.repeat(
        np.sqrt(np.add.reduceat(values * values, offsets[:-1])), lengths
    )
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values[
        positions_in_runs(lengths) < width
    ]
    return matrix


def _principal_axes(points: DataFrame, num_axes: int) -> np.ndarray:
    """Return the leading principal axes of the distinct vectors as columns, zero-padded to ``num_axes`` columns."""
    width = min(points.agg(F.max("space.length")).first()[0] or 1, _MAX_AXIS_COMPONENTS)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.pad(
                _unit_vectors(batch["embedding"], width),
                ((0, 0), (1, 0)),
                constant_values=1,
            )
            moments += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.flat[flat_indices]}
        )

    moment_sums = points.select("embedding").mapInArrow(
        sum_moments, "cell long, moment double"
    )
    moment_sums = (
        moment_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = np.zeros((width + 1, width + 1))
    moments.flat[moment_sums["cell"].to_numpy()] = moment_sums["moment"].to_numpy()
    scatter = moments[1:, 1:] - np.outer(moments[1:, 0], moments[1:, 0]) / max(
        moments[0, 0], 1
    )
    axes = np.linalg.eigh(scatter, "L").eigenvectors[:, ::-1][:, :num_axes]
    return np.pad(axes, ((0, 0), (0, num_axes - axes.shape[1])))


def _with_grid_order(
    points: DataFrame, dimensions: int, epsilon: float, block_rows: int
) -> DataFrame:
    """Compute each point's projected ``position``, grid-order rank within its space (``place``) and ``block``."""
    axes = _principal_axes(points, dimensions)

    def project(vectors: pa.Array) -> list[pa.Array]:
        positions = (_unit_vectors(vectors, len(axes)) @ axes).astype(np.float32)
        return [
            pa.FixedSizeListArray.from_arrays(positions.ravel(), dimensions).cast(
                pa.list_(pa.float32())
            )
        ]

    vectors = points.select("point", "space", "embedding")
    projected = with_arrow_columns(
        vectors, [F.col("embedding")], project, "position array<float>", ["embedding"]
    )
    with_cells = stage(projected, "positions").withColumn(
        "cell", F.transform("position", lambda x: F.floor(x / epsilon))
    )
    ranked = with_running_totals(
        with_cells, {"place": F.lit(1)}, ["cell", "point"], within=["space"]
    )
    return ranked.drop("cell").withColumn(
        "block", F.floor((F.col("place") - 1) / block_rows)
    )


def _find_candidate_block_pairs(
    ordered: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Return the block pairs (``space``, ``left`` <= ``right``) that may contain linked vectors.

    Starting from each space's full range, intervals are split eight ways, and only pairs whose bounding boxes are
    within ``epsilon`` are split further.
    """

    def box_corner(agg_fn, col_name: str) -> Column:
        return F.array(*(agg_fn(F.col(col_name)[axis]) for axis in range(dimensions)))

    blocks = ordered.groupBy("space", "block").agg(
        box_corner(F.min, "position").alias("low"),
        box_corner(F.max, "position").alias("high"),
    )
    blocks = stage_narrow(blocks, "block-boxes")

    def compute_bounding_boxes(level: int, side: str) -> DataFrame:
        intervals = blocks.groupBy(
            "space", F.shiftright("block", level * _FAN_OUT_BITS).alias(side)
        )
        return intervals.agg(
            box_corner(F.min, "low").alias(f"{side}_low"),
            box_corner(F.max, "high").alias(f"{side}_high"),
        )

    def axis_gap(axis: int) -> Column:
        bound_cols = (("left_low", "right_high"), ("right_low", "left_high"))
        return F.greatest(
            F.lit(0.0),
            *(
                F.col(low)[axis].cast("double") - F.col(high)[axis]
                for low, high in bound_cols
            ),
        )

    num_levels = math.ceil(
        (blocks.agg(F.max("block")).first()[0] or 0).bit_length() / _FAN_OUT_BITS
    )
    pairs = blocks.where("block = 0").select(
        "space", F.col("block").alias("left"), F.col("block").alias("right")
    )
    for level in reversed(range(num_levels)):
        for side in ("left", "right"):
            first_child = F.shiftleft(side, _FAN_OUT_BITS)
            pairs = pairs.withColumn(
                side,
                F.explode(
                    F.sequence(first_child, first_child + (1 << _FAN_OUT_BITS) - 1)
                ),
            )
            pairs = pairs.join(compute_bounding_boxes(level, side), ["space", side])
        is_close = (
            sum(axis_gap(axis) * axis_gap(axis) for axis in range(dimensions))
            <= epsilon**2
        )
        pairs = pairs.where((F.col("left") <= F.col("right")) & is_close).select(
            "space", "left", "right"
        )
    return pairs


def find_candidate_interval_pairs(
    positions: np.ndarray, left: range, right: range, epsilon: float
) -> Iterator[tuple[range, range]]:
    """Yield leaf interval pairs with bounding boxes within ``epsilon``. The input ranges must be equal or disjoint."""
    left_pos = positions[left.start : left.stop]
    right_pos = positions[right.start : right.stop]
    gaps = np.maximum(
        np.maximum(
            left_pos.min(axis=0) - right_pos.max(axis=0),
            right_pos.min(axis=0) - left_pos.max(axis=0),
        ),
        0,
    )
    if gaps @ gaps > epsilon**2:
        return
    longer, shorter = sorted((left, right), key=len, reverse=True)
    if len(longer) <= _LEAF_ROWS:
        yield left, right
        return
    lower = longer[: len(longer) // 2]
    upper = longer[len(longer) // 2 :]
    pairs = (
        [(lower, lower), (lower, upper), (upper, upper)]
        if left == right
        else [(lower, shorter), (upper, shorter)]
    )
    for pair in pairs:
        yield from find_candidate_interval_pairs(positions, *pair, epsilon)


def _join_blocks(
    blocks: DataFrame, block_pairs: DataFrame, threshold: float, epsilon: float
) -> DataFrame:
    """Find edges within each block and across ``block_pairs``. Pairs alternate between their left and right block's task."""
    owner = F.when((F.col("left") + F.col("right")) % 2 == 0, F.col("left")).otherwise(
        F.col("right")
    )
    assignments = block_pairs.select(
        "space",
        owner.alias("block"),
        (F.col("left") + F.col("right") - owner).alias("guest"),
    )
    remote_blocks = blocks.join(
        assignments.select("space", F.col("guest").alias("block")).distinct(),
        ["space", "block"],
    )
    keyed_blocks = remote_blocks.repartition("space", "block").withColumn(
        "shelf_mark", F.xxhash64("space", "block")
    )
    block_store = (
        None
        if block_pairs.isEmpty()
        else Shelf.stock(keyed_blocks.drop("space", "block"), "vector-blocks")
    )

    def join_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        local = _Block.of(table.filter(table["shelf_mark"].is_null()))
        yield from _find_edges(
            local, range(len(local)), range(len(local)), threshold, epsilon
        )
        for block_key in table["shelf_mark"].drop_null().to_pylist():
            combined = local + _Block.of(block_store.read(block_key))
            yield from _find_edges(
                combined,
                range(len(local)),
                range(len(local), len(combined)),
                threshold,
                epsilon,
            )

    block_refs = assignments.select(
        "space", "block", F.xxhash64("space", "guest").alias("shelf_mark")
    )
    grouped = blocks.unionByName(block_refs, allowMissingColumns=True).groupBy(
        "space", "block"
    )
    return grouped.applyInArrow(join_block, _EDGES_SCHEMA)


@dataclass(frozen=True)
class _Block:
    """Points in grid order, with their two-part digests, smallest ids, row counts, vectors and projected positions."""

    digests: np.ndarray
    first_ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Block":
        table = table.sort_by("place")
        return cls(
            np.column_stack([field.to_numpy() for field in table["point"].flatten()]),
            table["first_id"].to_numpy(),
            table["count"].to_numpy(),
            _unit_vectors(table["embedding"], len(table["embedding"][0])),
            flatten_lists(table["position"])[0]
            .reshape(table.num_rows, -1)
            .astype(np.float64),
        )

    def __len__(self) -> int:
        return len(self.copies)

    def __add__(self, other: "_Block") -> "_Block":
        return _Block(
            *map(np.concatenate, zip(vars(self).values(), vars(other).values()))
        )


def _find_edges(
    points: _Block, interval: range, other: range, threshold: float, epsilon: float
) -> Iterator[pa.RecordBatch]:
    """Yield the linked row count and union-find root of each point with an edge between the two intervals."""
    neighbour_counts = np.zeros(len(points), np.int64)
    roots = np.arange(len(points))
    vectors = points.vectors
    for left, right in find_candidate_interval_pairs(
        points.positions, interval, other, epsilon
    ):
        is_edge = (
            vectors[left.start : left.stop] @ vectors[right.start : right.stop].T
            >= threshold
        )
        src, dst = np.divmod(
            np.flatnonzero(np.triu(is_edge, 1) if left == right else is_edge),
            len(right),
        )
        src, dst = src + left.start, dst + right.start
        np.add.at(neighbour_counts, src, points.copies[dst])
        np.add.at(neighbour_counts, dst, points.copies[src])
        union_sets(roots, src, dst)
    if len(linked := np.flatnonzero(neighbour_counts)):
        digests = pa.StructArray.from_arrays(
            list(points.digests[linked].T), ["one", "two"]
        )
        columns = [
            digests,
            points.first_ids[linked],
            points.first_ids[roots[linked]],
            neighbour_counts[linked],
        ]
        yield pa.record_batch(
            columns, names=["point", "first_id", "root_id", "partners"]
        )
