"""Cluster near-duplicate documents with BagMinHash signatures, LSH banding and exact weighted Jaccard verification."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausemill.llm.arrays import (
    character_classes,
    to_binary_array,
    splitmix64,
    sanitize_text,
    with_arrow_columns,
)
from clausemill.llm.bagminhash import Bags, signatures
from clausemill.llm.components import connected_components, union_sets
from clausemill.llm.relational import (
    salted_join,
    split_by_ids,
    stage_narrow,
    unique_column_name,
    semi_join_ids,
)
from clausemill.runtime import stage

# When sizing tiles, a text counts as one extra row per this many bytes.
_BYTES_PER_TILE_ROW = 4096
# At this band width, random bucket collisions are negligible, even among billions of documents.
_MIN_BAND_BYTES = 6


@dataclass(frozen=True)
class Likeness:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, banding misses 6 in 100,000 pairs at the threshold, and 3 in 10 million at 0.85.
    ``tile_rows`` limits how much of a large group is compared per call, and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    seed: int = 0
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.tile_rows) < 1
        ):
            raise ValueError(
                "The threshold must lie above 0 and at most at 1, and all sizes must be positive."
            )

    @classmethod
    def for_edits(
        cls, edit_fraction: float, min_words: int = 50, miss_rate: float = 0.001
    ) -> "Likeness":
        """Return the strictest settings that match a text to a copy with ``edit_fraction`` of its words replaced.

        Applies to texts of at least ``min_words`` words. Replacing a word changes every shingle that contains it,
        so the default threshold tolerates one edit in 45 words, and 5% edits require 0.57. Uses the most rows per
        band that keep the false negative rate at or below ``miss_rate``.
        """
        defaults = cls()
        changed_fraction = (
            edit_fraction
            * min_words
            * defaults.shingle_words
            / max(min_words - defaults.shingle_words + 1, 1)
        )
        if not 0 <= changed_fraction < 1:
            raise ValueError(
                "The edited share cannot be negative, and must leave some shingles whole."
            )
        threshold = (1 - changed_fraction) / (1 + changed_fraction)
        miss_rates = {
            rows: (1 - threshold**rows) ** (defaults.components // rows)
            for rows in range(1, defaults.components + 1)
        }
        band_rows = max(
            (rows for rows, rate in miss_rates.items() if rate <= miss_rate), default=1
        )
        return cls(
            threshold, bands=defaults.components // band_rows, band_rows=band_rows
        )

    @property
    def components(self) -> int:
        return self.bands * self.band_rows

    @property
    def component_bytes(self) -> int:
        return -(-_MIN_BAND_BYTES // self.band_rows)


def cluster_near_duplicates(
    documents: DataFrame, config: Likeness = Likeness()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in its connected component) and ``kept`` for each row.

    Similarity is the weighted Jaccard index of the bags of lowercased word shingles, computed over full texts.
    Every match is verified exactly. A text shorter than a shingle counts as one shingle, so it only matches equal
    texts, and all null and blank texts form one cluster. Rows that share an id count as one document, which can
    match through any of its texts. Rows with a null id have no cluster and are kept. Other columns are ignored,
    and empty input returns no rows.
    """
    clusters = _build_clusters(documents, config)
    ids = documents.select(F.col("doc_id").cast("long"))
    assignments = ids.dropna().join(clusters, F.col("doc_id") == F.col("node"), "left")
    assignments = assignments.select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id")
    )
    assignments = assignments.unionByName(
        ids.where(F.isnull("doc_id")), allowMissingColumns=True
    )
    return assignments.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_duplicates(
    documents: DataFrame, config: Likeness = Likeness()
) -> DataFrame:
    """Keep one row per ``cluster_near_duplicates`` cluster and all rows with a null id, preserving all columns.

    The row with the smallest id is kept, with ties broken by the smallest text. Only rows that might be dropped
    are shuffled for this selection; all others pass straight through.
    """
    duplicate_id_col = unique_column_name(documents, "loser")
    row_number_col = unique_column_name(documents, "place")
    near_duplicate_ids = (
        _build_clusters(documents, config)
        .where("node != component")
        .select(F.col("node").alias(duplicate_id_col))
    )
    ids = documents.select(F.col("doc_id").cast("long")).dropna()
    repeated_ids = ids.groupBy("doc_id").count().where("count > 1").select("doc_id")
    candidates, passthrough = split_by_ids(
        documents,
        "doc_id",
        stage_narrow(repeated_ids.union(near_duplicate_ids), "contested-ids"),
    )
    canonical = candidates.join(
        near_duplicate_ids, F.col("doc_id") == F.col(duplicate_id_col), "left_anti"
    )
    ranked = canonical.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
    )
    return (
        ranked.where(F.col(row_number_col) == 1).drop(row_number_col).union(passthrough)
    )


def _build_clusters(documents: DataFrame, config: Likeness) -> DataFrame:
    """Match identical bags by digest, then bucket members to their leader, then the remaining cross-cluster pairs.

    The first two steps are linear in the size of a duplicate group and resolve nearly all buckets.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    ).dropna(subset="doc_id")
    doc_signatures = stage(_compute_signatures(texts, config), "signatures")
    bags = doc_signatures.groupBy("digest", "signature").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("count")
    )
    bags = stage_narrow(bags, "distinct-bags")
    duplicate_bags = bags.where("count > 1").select("digest", "first_id")
    exact_edges = salted_join(
        doc_signatures, duplicate_bags, "digest", "doc_id", counts=bags
    ).select("doc_id", "first_id")

    followers = stage_narrow(
        _assign_bucket_leaders(bags.withColumnRenamed("first_id", "doc_id"), config),
        "followers",
    )
    candidate_ids = followers.select(
        F.explode(F.array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    texts = stage(
        semi_join_ids(
            texts, "doc_id", stage_narrow(candidate_ids, "candidates")
        ).distinct(),
        "candidate-texts",
    )
    scored_pairs = stage(_with_leader_similarity(followers, texts, config), "compared")
    leader_edges = scored_pairs.where(F.col("similarity") >= config.threshold).select(
        "doc_id", "leader"
    )
    clusters = connected_components(leader_edges.union(exact_edges))

    assignments = scored_pairs.join(clusters, F.col("doc_id") == F.col("node"), "left")
    assignments = assignments.select(
        "leader", "doc_id", "load", F.coalesce("component", "doc_id").alias("class_id")
    )
    remaining_edges = stage_narrow(
        _find_cross_cluster_edges(stage_narrow(assignments, "placed"), texts, config),
        "remaining-links",
    )
    return (
        clusters
        if remaining_edges.isEmpty()
        else connected_components(clusters.union(remaining_edges))
    )


def _compute_signatures(texts: DataFrame, config: Likeness) -> DataFrame:
    """Compute each text's bag digest and BagMinHash signature.

    Components are truncated to one byte, or more for short bands. Collisions add under 0.4% to the match rate.
    """
    char_classes = character_classes()

    def rows_to_binary(matrix: np.ndarray) -> pa.Array:
        data = matrix.view(np.uint8)
        return to_binary_array(
            data.ravel(), np.arange(len(data) + 1) * data.shape[1]
        ).cast(pa.binary())

    def hash_batch(batch: pa.Array) -> list[pa.Array]:
        bags = Bags.of_shingles(batch, char_classes, config.shingle_words)
        hashes = splitmix64(
            signatures(bags, config.components, config.seed).astype(np.uint64)
        )
        truncated = hashes.view(np.uint8).reshape(*hashes.shape, -1)[
            :, :, : config.component_bytes
        ]
        return [
            rows_to_binary(bags.digests()),
            rows_to_binary(truncated.reshape(len(bags), -1)),
        ]

    return with_arrow_columns(
        texts,
        [F.col("text")],
        hash_batch,
        "digest binary, signature binary",
        ["text"],
        256 << 10,
    )


def _assign_bucket_leaders(doc_signatures: DataFrame, config: Likeness) -> DataFrame:
    """Pair each ``doc_id`` with the ``leader`` of every LSH bucket it belongs to, excluding self-pairs.

    The leader is the member with the smallest hash: random, but usually the same across a group's bands. The other
    members are its followers, so two documents in a bucket are either leader and follower or share a leader.
    """
    band_bytes = config.band_rows * config.component_bytes
    band_values = F.substr(
        "signature", F.col("band") * band_bytes + 1, F.lit(band_bytes)
    )
    banded = doc_signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    )
    banded = banded.select("doc_id", F.xxhash64("band", band_values).alias("bucket"))
    leader = F.min_by("doc_id", F.xxhash64("doc_id")).alias("leader")
    buckets = stage(
        banded.groupBy("bucket")
        .agg(F.count("*").alias("count"), leader)
        .where("count > 1"),
        "buckets",
    )
    members = salted_join(banded, buckets, "bucket", "doc_id", counts=buckets)
    return members.where("doc_id != leader").select("doc_id", "leader").distinct()


def _with_leader_similarity(
    followers: DataFrame, texts: DataFrame, config: Likeness
) -> DataFrame:
    """Add each follower's exact ``similarity`` to its leader, and its text size in tile rows (``load``)."""
    char_classes = character_classes()

    def compute_similarities(
        left_texts: pa.Array, right_texts: pa.Array
    ) -> list[pa.Array]:
        left_bags, right_bags = (
            Bags.of_shingles(batch, char_classes, config.shingle_words)
            for batch in (left_texts, right_texts)
        )
        return [pa.array(left_bags.similarities(right_bags))]

    leader_texts = texts.toDF("leader", "leader_text")
    counts = followers.groupBy("leader").count()
    pairs = salted_join(
        followers.join(texts, "doc_id"), leader_texts, "leader", "doc_id", counts=counts
    )
    pairs = pairs.withColumn(
        "load", F.floor(F.octet_length("text") / _BYTES_PER_TILE_ROW) + 1
    )
    text_cols = ["text", "leader_text"]
    return with_arrow_columns(
        pairs,
        [F.col(name) for name in text_cols],
        compute_similarities,
        "similarity double",
        text_cols,
    )


def _find_cross_cluster_edges(
    assignments: DataFrame, texts: DataFrame, config: Likeness
) -> DataFrame:
    """Find edges between the clusters of followers that share a leader.

    Each such edge involves a follower outside the group's largest cluster. Blocks of these minority followers are
    compared with blocks of all followers, one tile per block pair. This searches groups of any size exhaustively
    across many tasks, without materializing a row per pair.
    """
    multi_cluster_groups = _find_multi_cluster_groups(assignments)
    if not multi_cluster_groups.where(F.col("count") > config.tile_rows).isEmpty():
        assignments = _prune_isolated_followers(
            salted_join(
                assignments,
                multi_cluster_groups,
                "leader",
                "doc_id",
                counts=multi_cluster_groups,
            ),
            texts,
            config,
        )
        multi_cluster_groups = _find_multi_cluster_groups(assignments)
    char_classes = character_classes()

    def assign_block(load_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.ceil(F.col(load_col) / config.tile_rows))

    def list_blocks(load_col: str) -> Column:
        return F.sequence(
            F.lit(0).cast("long"), F.ceil(F.col(load_col) / config.tile_rows) - 1
        )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        bags = Bags.of_shingles(
            tile["text"].combine_chunks(), char_classes, config.shingle_words
        )
        query_rows, candidate_rows = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("asks", "answers")
        )
        query_idx, candidate_idx = np.nonzero(
            bags.similarity_matrix(query_rows, candidate_rows) >= config.threshold
        )
        cluster_ids, row_to_cluster = np.unique(
            tile["class_id"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(cluster_ids))
        union_sets(
            roots,
            row_to_cluster[query_rows[query_idx]],
            row_to_cluster[candidate_rows[candidate_idx]],
        )
        return pa.table({"one": cluster_ids, "other": cluster_ids[roots]}).filter(
            cluster_ids != cluster_ids[roots]
        )

    is_minority = F.col("class_id") != F.col("main_id")
    candidate_tiles = F.transform(
        list_blocks("strays"), lambda block: F.array(block, assign_block("count"))
    )
    query_tiles = F.transform(
        list_blocks("count"), lambda block: F.array(assign_block("strays"), block)
    )
    is_query = is_minority & (F.col("tile")[0] == assign_block("strays"))
    is_candidate = F.col("tile")[1] == assign_block("count")
    return (
        salted_join(
            assignments,
            multi_cluster_groups,
            "leader",
            "doc_id",
            counts=multi_cluster_groups,
        )
        .join(texts, "doc_id")
        .withColumn(
            "tile",
            F.explode(
                F.when(
                    is_minority, F.array_union(candidate_tiles, query_tiles)
                ).otherwise(candidate_tiles)
            ),
        )
        .select(
            "leader",
            "tile",
            "class_id",
            "text",
            is_query.alias("asks"),
            is_candidate.alias("answers"),
        )
        .groupBy("leader", "tile")
        .applyInArrow(find_tile_edges, "one long, other long")
    )


def _find_multi_cluster_groups(assignments: DataFrame) -> DataFrame:
    """Find leaders whose followers span multiple clusters.

    Returns the total load (``count``), the largest cluster (``main_id``) and the load outside it (``strays``).
    """
    cluster_loads = assignments.groupBy("leader", "class_id").agg(
        F.sum("load").alias("load")
    )
    agg_exprs = (
        "sum(load) AS count",
        "max_by(class_id, load) AS main_id",
        "sum(load) - max(load) AS strays",
    )
    return stage_narrow(
        cluster_loads.groupBy("leader")
        .agg(*map(F.expr, agg_exprs))
        .where("strays > 0"),
        "mixed-groups",
    )


def _prune_isolated_followers(
    assignments: DataFrame, texts: DataFrame, config: Likeness
) -> DataFrame:
    """Remove followers that provably match no other follower from groups that need multiple tiles.

    A text's similarity to any other is bounded by the fraction of its bag that occurs in other texts. Documents
    that only share a passage are therefore pruned before pairwise comparison, however many there are.
    """
    char_classes = character_classes()

    def extract_shingles(batch: pa.Array) -> list[pa.Array]:
        bags = Bags.of_shingles(batch, char_classes, config.shingle_words)
        fractions = bags.weights / np.repeat(bags.totals(), np.diff(bags.bounds))
        entries = pa.StructArray.from_arrays(
            [bags.elements.view(np.int64), fractions], ["shingle", "share"]
        )
        return [pa.ListArray.from_arrays(bags.bounds.astype(np.int32), entries)]

    assignments = stage_narrow(assignments, "mixed-followers")
    is_large = F.col("count") > config.tile_rows
    large_group_texts = texts.join(assignments.where(is_large), "doc_id", "left_semi")
    large_group_texts = large_group_texts.withColumn(
        "n_texts", F.count("*").over(Window.partitionBy("doc_id"))
    )
    schema = "shingles array<struct<shingle: long, share: double>>"
    isolated_docs = (
        with_arrow_columns(
            large_group_texts, [F.col("text")], extract_shingles, schema, ["text"]
        )
        .select("doc_id", "n_texts", F.inline("shingles"))
        .groupBy("shingle")
        .agg(
            *map(
                F.expr,
                (
                    "sum(n_texts) AS n_texts",
                    "max(doc_id) AS loner",
                    "max(share) AS share",
                ),
            )
        )
        .where("n_texts = 1")
        .groupBy("loner")
        .agg(F.sum("share").alias("own_share"))
        .where(F.col("own_share") > 1 - config.threshold + 1e-9)
    )
    remaining = assignments.join(
        isolated_docs, is_large & (F.col("doc_id") == F.col("loner")), "left_anti"
    )
    return stage_narrow(remaining.drop("count", "main_id", "strays"), "placed")
