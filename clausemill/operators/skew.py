"""Group-wise operations that stay parallel when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BITS = 10
NUM_SALT_BUCKETS = 256


def position_block() -> Column:
    """Bucket ``position`` into blocks of 1,024 values. Positions are unique, so a block has at most 1,024 rows."""
    return F.shiftright("position", BLOCK_BITS)


def with_offsets(df: DataFrame, keys: Sequence[str], size_col: str) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size_col`` per key in ``position`` order, and the key's ``total``.

    To avoid skew, input rows are only ever grouped by block. The windows that span a whole key
    process one pre-aggregated row per block.
    """
    df = df.withColumn("block", position_block())
    key_window = Window.partitionBy(*keys)
    blocks = (
        df.groupBy(*keys, "block")
        .agg(F.sum(size_col).alias("block_size"))
        .select(
            *keys,
            "block",
            (
                F.sum("block_size").over(key_window.orderBy("block"))
                - F.col("block_size")
            ).alias("block_offset"),
            F.sum("block_size").over(key_window).alias("total"),
        )
    )
    offset_in_block = F.sum(size_col).over(
        Window.partitionBy(*keys, "block").orderBy("position")
    ) - F.col(size_col)
    joined = df.join(blocks, [*keys, "block"]).withColumn(
        "offset", F.col("block_offset") + offset_in_block
    )
    return joined.drop("block", "block_offset")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), so a large group costs no more than a small one.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join ``df`` to a lookup table that is unique on ``join_keys``, salting keys to spread them across tasks.

    A lookup row is replicated only for the salt values that occur with its key, so rare keys need just one copy.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS)))
    salted_lookup = (
        salted.select(*join_keys, "salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "salt"], "left").drop("salt")
