"""Bag-of-words features: term counts, the vocabulary and TF-IDF weights.

Each text is tokenized once into a bag of terms, from which all vocabularies and weights are derived.
Regular contracts are counted and weighted within a single row, so their terms are only shuffled as
per-batch subtotals for the vocabulary. Oversized contracts are counted per part and aggregated by term.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clausemill.functions.batches import (
    batch_udf,
    sizes_to_offsets,
    flatten_lists,
    iter_with_memory_release,
    slices,
)
from clausemill.functions.ngrams import (
    TermCounts,
    TokenStream,
    count_terms,
    split_tokens,
)
from clausemill.operators.contracts import ContractRows, Contracts
from clausemill.operators.skew import position_block
from clausemill.runtime import collect_bounded, materialize

VOCABULARY_SIZE = 20_000
MAX_VOCABULARY_SIZE = 1_000_000
TEXTS_PER_CALL = 2_048
_BYTES_PER_SUBTOTAL = 8 << 20
_TERM_BAG_SCHEMA = "struct<terms: string, counts: array<int>>"
_SPARSE_VECTOR_SCHEMA = "struct<indices: array<int>, weights: array<double>>"


class Bags(ContractRows):
    """Per-contract term counts. Materialize them if they are read more than once.

    A ``bag`` stores newline-terminated terms in a single string, which Spark transfers much faster than
    an array. Oversized contracts are stored in ``parts`` as one row per ``term`` with its ``tf``, plus a
    null-term placeholder row that preserves the contract's key even if it has no terms.
    """

    content = "bag"

    @classmethod
    def of(cls, contracts: Contracts) -> "Bags":
        def build_term_bags(texts: pa.Array) -> pa.Array:
            return _pack_term_bags(split_tokens(texts), len(texts))

        bag = batch_udf(build_term_bags, _TERM_BAG_SCHEMA, TEXTS_PER_CALL)(
            "text"
        ).alias("bag")
        parts = (
            None
            if contracts.parts is None
            else _merge_part_term_counts(contracts.parts, contracts.keys)
        )
        return cls(contracts.whole.select(*contracts.keys, bag), parts)


@dataclass(frozen=True)
class Vocabulary:
    """Terms in code point order, with their inverse document frequencies."""

    terms: pa.Array
    idf: np.ndarray

    @classmethod
    def fit(cls, bags: Bags, size: int = VOCABULARY_SIZE) -> "Vocabulary":
        return cls.from_subtotals(term_subtotals(bags), bags.names().count(), size)

    @classmethod
    def from_subtotals(
        cls, subtotals: DataFrame, n_contracts: int, size: int = VOCABULARY_SIZE
    ) -> "Vocabulary":
        return cls.from_table(
            collect_bounded(
                _select_top_terms(subtotals, n_contracts, size), size, "terms"
            )
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "Vocabulary":
        table = table.sort_by("term")
        return cls(table["term"].combine_chunks(), table["idf"].to_numpy())

    def weigh(self, texts: pa.Array) -> pa.StructArray:
        """Return an L2-normalized sparse vector per text, weighting vocabulary terms by ``(1 + ln tf) * idf``."""
        return self._vectors(count_terms(split_tokens(texts), self.terms), len(texts))

    def weigh_bags(self, bags: pa.Array) -> pa.StructArray:
        """Return the same vectors as ``weigh`` from precomputed term counts."""
        terms, rows, counts = _unpack_term_bags(bags)
        indices = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        in_vocab = np.flatnonzero(indices >= 0)
        in_vocab = in_vocab[
            np.argsort(rows[in_vocab] * len(self.terms) + indices[in_vocab])
        ]
        return self._vectors(
            TermCounts(self.terms, rows[in_vocab], indices[in_vocab], counts[in_vocab]),
            len(bags),
        )

    def _vectors(self, sparse_counts: TermCounts, n_texts: int) -> pa.StructArray:
        _, rows, indices, counts = sparse_counts
        weights = (1 + np.log(counts)) * self.idf[indices]
        weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
        offsets = sizes_to_offsets(np.bincount(rows, minlength=n_texts))
        fields = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (indices.astype(np.int32), weights)
        ]
        return pa.StructArray.from_arrays(fields, ["indices", "weights"])

    def lookup(self, spark: SparkSession) -> DataFrame:
        """Return a ``(term, term_index, idf)`` lookup table with a broadcast hint."""
        indices = np.arange(len(self.terms), dtype=np.int32)
        table = pa.table({"term": self.terms, "term_index": indices, "idf": self.idf})
        return F.broadcast(spark.createDataFrame(table))


def term_counts(bags: Bags) -> DataFrame:
    """Return one row per contract and distinct ``term``, with the key columns and term frequency ``tf``."""
    return bags.derive(
        lambda whole: _explode_term_bags(whole, bags.keys), lambda parts: parts.dropna()
    )


def term_subtotals(bags: Bags, by: str | None = None) -> DataFrame:
    """Return partial aggregates ``(group, term, total_count, doc_freq)`` for each batch of contracts.

    ``group`` is the value of the integer key column ``by``, or 0 if ``by`` is not given.
    """
    group = (F.col(by) if by else F.lit(0)).cast("int").alias("group")

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            groups = batch["group"].unique()
            for group_id in groups:
                group_bags = (
                    batch["bag"]
                    if len(groups) == 1
                    else batch["bag"].filter(pc.equal(batch["group"], group_id))
                )
                for (bag_slice,) in slices(
                    [group_bags], TEXTS_PER_CALL, _BYTES_PER_SUBTOTAL
                ):
                    yield _compute_batch_subtotals(group_id, bag_slice)

    def from_whole(whole: DataFrame) -> DataFrame:
        schema = "group int, term string, total_count bigint, doc_freq bigint"
        return whole.select(group, "bag").mapInArrow(aggregate_batches, schema)

    def from_parts(parts: DataFrame) -> DataFrame:
        return parts.dropna().select(
            group, "term", F.col("tf").alias("total_count"), F.lit(1).alias("doc_freq")
        )

    return bags.derive(from_whole, from_parts)


def sum_subtotals(subtotals: DataFrame, *by: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("total_count", "doc_freq"))
    return subtotals.groupBy(*by, "term").agg(*sums)


def build_vocabulary_table(bags: Bags, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Select the ``size`` most frequent terms, breaking ties by term, and index them in code point order."""
    top_terms = _select_top_terms(term_subtotals(bags), bags.names().count(), size)
    entry = F.struct("term", "total_count", "doc_freq", "idf")
    sorted_terms = top_terms.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    indexed_terms = sorted_terms.select(
        F.posexplode("entries").alias("term_index", "entry")
    )
    return indexed_terms.select(
        "entry.term", "term_index", "entry.total_count", "entry.doc_freq", "entry.idf"
    )


def term_vector(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the text's TF-IDF vector as ``struct<indices, weights>``."""
    return batch_udf(vocabulary.weigh, _SPARSE_VECTOR_SCHEMA, TEXTS_PER_CALL)(text)


def term_vectors(bags: Bags, vocabulary: Vocabulary) -> DataFrame:
    """Return each contract's key columns and TF-IDF ``vector``, which is empty if no term is in the vocabulary."""
    vector = batch_udf(vocabulary.weigh_bags, _SPARSE_VECTOR_SCHEMA, TEXTS_PER_CALL)(
        "bag"
    ).alias("vector")
    return bags.derive(
        lambda whole: whole.select(*bags.keys, vector),
        lambda parts: term_vectors_from_parts(parts, bags.keys, vocabulary),
    )


def term_vectors_from_parts(
    parts: DataFrame, keys: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Build TF-IDF vectors from ``Bags.parts``. A contract of any size collects at most one entry per vocabulary term."""
    in_vocab = parts.join(vocabulary.lookup(parts.sparkSession), "term")
    tf_idf = F.expr("(1 + ln(tf)) * idf")
    weighted = in_vocab.withColumn(
        "weight",
        tf_idf / F.sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy(*keys))),
    )
    return _assemble_sparse_vectors(weighted, parts, keys)


def log_tf_vectors(bags: Bags, terms: pa.Array) -> DataFrame:
    """Like ``term_vectors``, but with vocabulary-independent ``1 + ln tf`` weights and no guaranteed entry order."""

    def compute_log_tf(bags: pa.Array) -> pa.Array:
        bag_terms, rows, counts = _unpack_term_bags(bags)
        indices = pc.index_in(bag_terms, terms).fill_null(-1).to_numpy()
        in_vocab = indices >= 0
        offsets = sizes_to_offsets(np.bincount(rows[in_vocab], minlength=len(bags)))
        entries = indices[in_vocab], (1 + np.log(counts[in_vocab])).astype(np.float32)
        fields = [pa.ListArray.from_arrays(offsets, values) for values in entries]
        return pa.StructArray.from_arrays(fields, ["indices", "weights"])

    def from_parts(parts: DataFrame) -> DataFrame:
        in_vocab = parts.join(
            Vocabulary(terms, np.ones(len(terms))).lookup(bags.spark), "term"
        )
        return _assemble_sparse_vectors(
            in_vocab.withColumn("weight", F.expr("float(1 + ln(tf))")), parts, bags.keys
        )

    vector = batch_udf(
        compute_log_tf,
        "struct<indices: array<int>, weights: array<float>>",
        TEXTS_PER_CALL,
    )("bag")
    return bags.derive(
        lambda whole: whole.select(*bags.keys, vector.alias("vector")), from_parts
    )


def _assemble_sparse_vectors(
    weighted: DataFrame, parts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate ``term_index`` and ``weight`` rows into one ``vector`` for every contract in ``parts``."""
    entry = F.struct("term_index", "weight")
    aggregated = weighted.groupBy(*keys).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    entries = F.coalesce("entries", F.array())
    vector = F.struct(
        entries["term_index"].alias("indices"), entries["weight"].alias("weights")
    )
    return (
        parts.select(*keys)
        .distinct()
        .join(aggregated, list(keys), "left")
        .select(*keys, vector.alias("vector"))
    )


def explode_vector() -> Column:
    """Explode ``vector`` into one ``(term_index, weight)`` row per entry."""
    return F.inline(F.arrays_zip("vector.indices", "vector.weights")).alias(
        "term_index", "weight"
    )


def term_weights(bags: Bags, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per in-vocabulary ``term`` of each contract, with the key columns and its ``weight``."""
    exploded = term_vectors(bags, vocabulary).select(*bags.keys, explode_vector())
    return exploded.join(vocabulary.lookup(exploded.sparkSession), "term_index").select(
        *bags.keys, "term", "weight"
    )


def _pack_term_bags(tokens: TokenStream, n_texts: int) -> pa.StructArray:
    sparse_counts = count_terms(tokens)
    offsets = sizes_to_offsets(np.bincount(sparse_counts.rows, minlength=n_texts))
    lines = pc.binary_join_element_wise(sparse_counts.terms, "", "\n").take(
        sparse_counts.columns
    )
    terms, counts = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (lines, sparse_counts.counts.astype(np.int32))
    )
    return pa.StructArray.from_arrays(
        [pc.binary_join(terms, ""), counts], ["terms", "counts"]
    )


def _unpack_term_bags(bags: pa.StructArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Flatten bags into parallel arrays of terms, row indices and counts."""
    terms, counts = bags.flatten()
    lines = pc.split_pattern(terms, "\n").flatten()
    values, offsets = flatten_lists(counts)
    return (
        lines.filter(pc.not_equal(lines, "")),
        np.repeat(np.arange(len(bags)), np.diff(offsets)),
        values,
    )


def _compute_batch_subtotals(group: pa.Scalar, bags: pa.StructArray) -> pa.RecordBatch:
    terms, _, counts = _unpack_term_bags(bags)
    encoded = terms.dictionary_encode()
    columns = {
        "group": pa.repeat(group, len(encoded.dictionary)),
        "term": encoded.dictionary,
        "total_count": np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64),
        "doc_freq": np.bincount(encoded.indices.to_numpy()),
    }
    return pa.record_batch(columns)


def _select_top_terms(subtotals: DataFrame, n_contracts: int, size: int) -> DataFrame:
    if not 0 < size <= MAX_VOCABULARY_SIZE:
        raise ValueError(
            f"The vocabulary size must be between 1 and {MAX_VOCABULARY_SIZE:,}."
        )
    idf = 1 + F.log((1 + n_contracts) / (1 + F.col("doc_freq")))
    return (
        sum_subtotals(subtotals)
        .orderBy(F.desc("total_count"), "term")
        .limit(size)
        .withColumn("idf", idf)
    )


def _bag_with_boundary_tokens(text: str) -> Column:
    """Return a struct of the text's ``bag`` and its ``first`` and ``last`` tokens."""

    def build_bags_with_boundaries(texts: pa.Array) -> pa.Array:
        tokens = split_tokens(texts)
        offsets = tokens.rows.searchsorted(np.arange(len(texts) + 1))
        codes = pa.array(tokens.codes)
        positions = (
            pa.array(indices, mask=offsets[:-1] == offsets[1:])
            for indices in (offsets[:-1], offsets[1:] - 1)
        )
        boundaries = [
            tokens.spellings.take(codes.take(indices)) for indices in positions
        ]
        return pa.StructArray.from_arrays(
            [_pack_term_bags(tokens, len(texts)), *boundaries], ["bag", "first", "last"]
        )

    return batch_udf(
        build_bags_with_boundaries,
        f"struct<bag: {_TERM_BAG_SCHEMA}, first: string, last: string>",
        TEXTS_PER_CALL,
    )(text)


def _explode_term_bags(bags: DataFrame, keys: Sequence[str]) -> DataFrame:
    terms = F.array_remove(F.split("bag.terms", "\n"), "")
    counts = F.col("bag.counts").cast("array<bigint>")
    return bags.select(*keys, F.inline(F.arrays_zip(terms, counts)).alias("term", "tf"))


def _merge_part_term_counts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum term counts across parts, including bigrams that span part boundaries."""
    bags = materialize(
        parts.withColumn("counted", _bag_with_boundary_tokens("text")).select(
            *keys, "position", "counted.*"
        )
    )
    part_boundaries = bags.select(
        *keys, position_block().alias("block"), "position", "first", "last"
    ).dropna()
    block_boundaries = part_boundaries.groupBy(*keys, "block").agg(
        F.min_by("first", "position").alias("first"),
        F.max_by("last", "position").alias("last"),
    )

    def get_boundary_bigrams(
        boundaries: DataFrame, partition_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        prev_token = F.lag("last").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )
        return boundaries.select(
            *keys,
            F.concat(prev_token, F.lit(" "), "first").alias("term"),
            F.lit(1).alias("tf"),
        ).dropna()

    within_block_bigrams = get_boundary_bigrams(
        part_boundaries, [*keys, "block"], "position"
    )
    cross_block_bigrams = get_boundary_bigrams(block_boundaries, keys, "block")
    placeholders = bags.selectExpr(*keys, "string(NULL) AS term", "0 AS tf")
    counts = (
        _explode_term_bags(bags, keys)
        .union(within_block_bigrams)
        .union(cross_block_bigrams)
        .union(placeholders)
    )
    return counts.groupBy(*keys, "term").agg(F.sum("tf").alias("tf"))
