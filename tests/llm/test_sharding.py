import io
import random
import re
from collections import Counter, defaultdict
from contextlib import redirect_stdout
from hashlib import md5
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from clausemill.llm.sharding import assign_shards, write_shards
from clausemill.session import copy_session
from tests.compare import collect_dicts
from tests.llm.builders import has_own_columns, table, with_clashing_columns


def min_shard_capacity(sizes: list[int], n_shards: int) -> int:
    """Return the smallest possible maximum shard size, using dynamic programming over all split points."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.array(
            [
                np.maximum(best[: n + 1], total - prefix_sums[: n + 1]).min()
                for n, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def validate_shard_loads(rows: list[dict]) -> Counter:
    """Check row sizes, slot numbering and that identical texts share a shard, then return bytes per shard."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode()) + 16
        shard_sizes[row["shard"]] += row["size"]
        slots_by_shard[row["shard"]].append(row["slot"])
        shards_by_text[row["text"] or ""].add(row["shard"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return shard_sizes


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_split_points_minimize_largest_shard(many_tasks, shards):
    rng = random.Random(shards)
    texts = [
        f"{n}é" + "x" * int(min(rng.paretovariate(1.2), 150) * 20) for n in range(2000)
    ]
    texts += rng.choices(texts, k=300)
    shard_sizes = validate_shard_loads(
        collect_dicts(assign_shards(table(many_tasks, list(enumerate(texts))), shards))
    )
    groups = sorted(
        (md5(text.encode()).digest(), n * (len(text.encode()) + 16))
        for text, n in Counter(texts).items()
    )
    assert sorted(shard_sizes) == list(range(shards))
    assert max(shard_sizes.values()) == min_shard_capacity(
        [size for _, size in groups], shards
    )


def test_skewed_duplicate_group_leaves_other_shards_balanced(spark, output):
    rows = [(n, "the same text" if n % 3 == 0 else f"text {n:08}") for n in range(6000)]
    sharded_df = assign_shards(table(spark, rows), 12)
    *other_sizes, largest_size = sorted(
        validate_shard_loads(collect_dicts(sharded_df)).values()
    )
    assert largest_size == 2000 * 29 and len(other_sizes) == 11
    assert other_sizes[-1] <= 1.25 * sum(other_sizes) / 11

    write_shards(sharded_df, output)
    shard_dirs = list(Path(output).glob("shard=*"))
    shard_slots = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in _read_slots(file)
        ]
        for shard_dir in shard_dirs
    ]
    assert sum(map(len, shard_slots)) == 6000 and all(
        slots == list(range(len(slots))) for slots in shard_slots
    )


def _read_slots(file: Path) -> list[int]:
    return pq.ParquetFile(file).read()["slot"].to_pylist()


def test_edge_case_rows_and_fewer_groups_than_shards(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (3, "other"),
        (4, "long " * 300_000),
    ]
    actual = collect_dicts(
        assign_shards(
            with_clashing_columns(table(spark, rows), "size", "shard", "slot"), 40
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert sorted(validate_shard_loads(actual)) == list(range(5)) and all(
        map(has_own_columns, actual)
    )


def test_text_column_is_shuffled_once(spark, output):
    table(spark, [(n, f"text {n % 50}") for n in range(200)]).write.parquet(output)
    session = copy_session(spark, {})
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = io.StringIO()
    with redirect_stdout(plan):
        assign_shards(session.read.parquet(output), 4).explain("formatted")
    exchange_inputs = re.findall(r"\d\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert sum("text#" in columns for columns in exchange_inputs) == 1


def test_empty_input(spark):
    assert assign_shards(table(spark, []), 40).collect() == []
