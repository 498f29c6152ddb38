"""Builders for small synthetic tables."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key fact count salt salts range digest text_hash queue own place loser inputs c0 start end bucket node point "
    "first_id part id line block"
).split()


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    fields = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(fields.names, row)) for row in rows], to_arrow_schema(fields)
    )
    return spark.createDataFrame(arrow_table, fields)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_NAMES, "with.dot", *extra_names]}
    )


def has_own_columns(row: dict) -> bool:
    return all(row[name] == "mine" for name in [*CLASHING_NAMES, "with.dot"])


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 12)))
        for _ in range(count)
    ]


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))


def shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the application so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
