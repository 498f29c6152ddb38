"""Skew-resistant joins and running totals, using only built-in Spark functions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clausemill.runtime import MAX_LOOKUP_ROWS, stage

_ROWS_PER_SALT = 64
_PARTITIONS_PER_NARROW_FILE = 8
_MAX_FILTER_WORDS = 1 << 21
_IDS_PER_FILTER_WORD = 6
_BITS_PER_ID = 4


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stage_narrow(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage a narrow table in fewer, larger files, since shuffle partitions are sized for much larger text data."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return stage(
        rows.coalesce(
            max(cores, get_shuffle_partitions(rows) // _PARTITIONS_PER_NARROW_FILE)
        ),
        purpose,
    )


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a column name that does not collide with any in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def row_identity() -> dict[str, Column]:
    """Return key expressions that distinguish documents even when their ids are null or duplicated."""
    return {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def enrich_from_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Mapping[str, Column],
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``lookup`` and add the columns that ``derive`` builds from the matched row (a struct, or null).

    ``keys`` maps the unique key of ``lookup`` to expressions over ``rows``; the join is null-safe. Lookup columns
    are nested in a struct, so they cannot collide with the columns of ``rows``.
    """
    key_col = unique_column_name(rows, "key")
    lookup_col = unique_column_name(rows, "fact")
    conditions = [
        F.col(key_col)[name].eqNullSafe(F.col(lookup_col)[name]) for name in keys
    ]
    joined = rows.withColumn(key_col, F.struct(*alias_columns(keys))).join(
        lookup.select(F.struct("*").alias(lookup_col)), conditions, "left"
    )
    return joined.withColumns(dict(derive(F.col(lookup_col)))).drop(key_col, lookup_col)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join on ``key``, salting hot keys with a hash of ``spread_by`` to distribute their rows across tasks.

    At most one key per shuffle partition is salted. That bounds the broadcast, and no key beyond the limit can exceed
    the average partition size. Pass ``counts`` (``key``, ``count``) to reuse existing key counts.
    """
    n_partitions = get_shuffle_partitions(rows)
    counts = rows.groupBy(key).count() if counts is None else counts
    top_keys = (
        counts.where(F.col("count") > _ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(n_partitions)
    )
    hot_keys = top_keys.select(
        key,
        F.least(F.ceil(F.col("count") / _ROWS_PER_SALT), F.lit(4 * n_partitions)).alias(
            "salts"
        ),
    )
    n_salts = F.coalesce("salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), key, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted_rows = with_salt(rows, F.pmod(F.xxhash64(spread_by), n_salts))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "salt"], how).drop("salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    max_broadcast_rows: int = MAX_LOOKUP_ROWS,
) -> DataFrame:
    """Left-join a staged, narrow lookup table: a broadcast join if its row count is small, otherwise a salted join."""
    if lookup.count() <= max_broadcast_rows:
        return rows.join(F.broadcast(lookup), key, "left")
    return salted_join(rows, lookup, key, spread_by, "left")


def split_by_ids(
    rows: DataFrame, key: str, ids: DataFrame, max_words: int = _MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of an integer ``key`` in the staged ``ids``.

    ``rows`` is not shuffled, and only the possible matches need to be joined with the ids. The test is a blocked Bloom
    filter with a false positive rate of about 2%, capped at ``max_words`` 64-bit words to bound its broadcast. Beyond
    that capacity the false positive rate rises, but there are never false negatives.
    """
    n_words = min(ids.count() // _IDS_PER_FILTER_WORD + 1, max_words)
    value = F.col(key).cast("long")
    slot_col = unique_column_name(rows, "slot")
    bits_col = unique_column_name(rows, "bits")
    word_index = F.pmod(F.xxhash64(value), F.lit(n_words))
    mask = F.lit(0).cast("long")
    for seed in range(_BITS_PER_ID):
        mask = mask.bitwiseOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.hash(value, F.lit(seed))
            )
        )
    bloom_filter = ids.groupBy(word_index.alias(slot_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    joined = rows.join(F.broadcast(bloom_filter), word_index == F.col(slot_col), "left")
    is_candidate = value.isNotNull() & mask.bitwiseAND(F.col(bits_col)).eqNullSafe(mask)
    return joined.where(is_candidate).drop(slot_col, bits_col), joined.where(
        ~is_candidate
    ).drop(slot_col, bits_col)


def semi_join_ids(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Semi-join wide rows with a staged table of ids, shuffling only the rows that pass a Bloom filter."""
    return split_by_ids(rows, key, ids)[0].join(ids, key, "left_semi")


def anti_join_ids(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Anti-join wide rows with a staged table of ids, shuffling only the rows that pass a Bloom filter."""
    (candidates, unmatched), id_col = split_by_ids(rows, key, ids), unique_column_name(
        rows, "listed"
    )
    return candidates.join(
        ids.select(F.col(key).alias(id_col)), F.col(key) == F.col(id_col), "left_anti"
    ).union(unmatched)


def with_running_totals(
    rows: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    split_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add an inclusive running total of each value, ordered by ``order_by``, for each ``within`` group.

    Rows are range-partitioned, so a large group spans many tasks. The partitions are staged because their bounds
    are sampled and would change on recomputation. Only a partition's first group can start in an earlier one, so
    there is at most one row of offsets per partition, and the offsets are broadcast. If the sort keys are long,
    ``split_by`` can supply a coarser form of them to partition by.
    """
    partitioned = rows.repartitionByRange(*within, *(split_by or order_by))
    partitioned = stage(
        partitioned.withColumn("range", F.spark_partition_id()), "ranges"
    )
    group_keys = ["range", *within]
    offset_window = (
        Window.partitionBy(*within)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        partitioned.groupBy(*group_keys)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select(
            *group_keys,
            *(F.sum(name).over(offset_window).alias(name) for name in values)
        )
        .dropna(subset=list(values))
    )
    return enrich_from_lookup(
        partitioned.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        ),
        F.broadcast(offsets),
        {name: F.col(name) for name in group_keys},
        lambda offset: {
            name: F.col(name) + F.coalesce(offset[name], F.lit(0)) for name in values
        },
    ).drop("range")


def with_storage_position(rows: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from a Parquet table and add a zero-based ``position``, ordered by file name and row index.

    This recovers the write order of a sorted table regardless of input splits. Only one count per file is shuffled.
    Input that is not a plain file scan is staged first, so its partitions determine the order.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        indexed = rows.select(
            *columns,
            metadata.file_path.alias("file"),
            metadata.row_index.alias("position")
        )
    except AnalysisException:
        return with_storage_position(
            stage(rows.select(*columns), "ordered-rows"), *columns
        )
    file_stats = indexed.groupBy("file").agg(
        F.count("*").alias("rows"), F.max("position").alias("last")
    )
    file_stats = stage_narrow(file_stats, "file-sizes")
    if not file_stats.where("rows != last + 1").isEmpty():
        return with_storage_position(
            stage(rows.select(*columns), "ordered-rows"), *columns
        )
    end_offsets = with_running_totals(
        file_stats, {"end": F.col("rows")}, [F.length("file"), "file"]
    )
    offsets = stage_narrow(
        end_offsets.selectExpr("file", "end - rows AS start"), "file-starts"
    )
    return lookup_join(indexed, offsets, "file", "position").select(
        *columns, F.expr("start + position AS position")
    )
