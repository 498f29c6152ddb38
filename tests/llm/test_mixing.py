import heapq
import struct
from collections import Counter
from itertools import accumulate

import pytest
import xxhash

from clausemill.llm.mixing import mix_sources, mixed_stream
from tests.compare import collect_dicts
from tests.llm.builders import (
    has_own_columns,
    runs_python,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, source string, text string"
SOURCES = ["B"] * 60 + ["a"] * 600 + ["é"] * 300 + [None] * 300
ROWS = [(n, source, "word\t" * (5 + n % 11)) for n, source in enumerate(SOURCES)]


@pytest.fixture(scope="module")
def mix(many_tasks) -> list[dict]:
    mixed_df = mix_sources(
        table(many_tasks, ROWS, SCHEMA), (5, 2, 1), budget_share=1.5, max_epochs=2
    )
    assert not runs_python(mixed_df)
    return sorted(collect_dicts(mixed_df), key=lambda row: row["doc_id"])


def test_redistributes_budget_from_exhausted_sources(mix):
    sizes, targets = (
        {row["source"]: row[column] for row in mix}
        for column in ("source_size", "target")
    )
    assert sizes == {
        source: sum(
            len(text.split()) for _, row_source, text in ROWS if row_source == source
        )
        for source in sizes
    }
    remaining_budget = 1.5 * sum(sizes.values()) - 2 * sizes["B"] - 2 * sizes[None]
    assert targets == pytest.approx(
        {
            "B": 2 * sizes["B"],
            "a": remaining_budget * 2 / 3,
            "é": remaining_budget / 3,
            None: 2 * sizes[None],
        }
    )


def test_sources_reach_targets_and_fill_budget(mix):
    sampled_sizes = Counter()
    for row in mix:
        assert row["taken"] == row["size"] * len(row["positions"]) <= 2 * row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    assert all(abs(sampled_sizes[row["source"]] - row["target"]) <= 30 for row in mix)
    assert 0 <= 1.5 * sum(row["size"] for row in mix) - sampled_sizes.total() < 15


def test_stream_is_ordered_by_finish_time_and_repeats_only_after_full_epoch(mix):
    stream = sorted(
        ((position, row) for row in mix for position in row["positions"]),
        key=lambda sample: sample[0],
    )
    assert [position for position, _ in stream] == list(range(len(stream)))
    cumulative_sizes, finish_times = Counter(), []
    for position, row in stream:
        cumulative_sizes[row["source"]] += row["size"]
        finish_times.append(cumulative_sizes[row["source"]] / row["target"])
        assert (position == row["positions"][0]) == (
            cumulative_sizes[row["source"]] <= row["source_size"]
        )
    assert finish_times == sorted(finish_times)


def chained_hash(*fields: bytes | None) -> int:
    """Reproduce Spark's ``xxhash64``: hash each non-null field using the previous hash as the seed."""
    value = 42
    for field in fields:
        value = value if field is None else xxhash.xxh64_intdigest(field, value)
    return value - (value >> 63 << 64)


def test_stream_matches_weighted_fair_queue_reference(mix):
    def build_source_queue(source: str | None, target: float):
        samples = []
        for epoch in (1, 2):
            for doc_id, _, text in (row for row in ROWS if row[1] == source):
                size = len(text.split())
                packed_fields = map(
                    struct.pack,
                    ("<i", "<i", "<q", "<q"),
                    (0, epoch, doc_id, chained_hash(text.encode())),
                )
                sort_key = chained_hash(
                    *packed_fields, source and source.encode(), struct.pack("<q", size)
                )
                samples.append((epoch, sort_key, doc_id, size))
        samples.sort()
        return [
            (total / target, *sample[1:])
            for total, sample in zip(
                accumulate(sample[3] for sample in samples), samples
            )
        ]

    targets = {row["source"]: row["target"] for row in mix}
    budget = 1.5 * sum(len(row[2].split()) for row in ROWS)
    merged = list(heapq.merge(*(build_source_queue(*item) for item in targets.items())))
    expected = [
        sample[2]
        for sample, total in zip(merged, accumulate(sample[3] for sample in merged))
        if total <= budget
    ]
    assert sorted(
        (position, row["doc_id"]) for row in mix for position in row["positions"]
    ) == list(enumerate(expected))


def test_mix_is_independent_of_input_order_and_partitioning(spark, mix):
    remixed_df = mix_sources(
        table(spark, ROWS[::-1], SCHEMA).repartition(5),
        (5, 2, 1),
        budget_share=1.5,
        max_epochs=2,
    )
    assert sorted(collect_dicts(remixed_df), key=lambda row: row["doc_id"]) == mix


def test_named_weights_and_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (None, "a", "x\u00a0y z"),
        (3, None, "x " * 200_000),
        (4, "other", "x y"),
    ]
    rows += [(5, "a", "twice the same")] * 2 + [(6, "blank", " \r\n")]
    documents = with_clashing_columns(
        table(spark, rows, SCHEMA),
        "size",
        "source_size",
        "target",
        "taken",
        "positions",
    )
    mixed_df = mix_sources(documents, {"a": 0.7, None: 0.3, "blank": 1})
    actual = collect_dicts(mixed_df)
    assert Counter(
        (row["doc_id"], row["size"], row["taken"]) for row in actual
    ) == Counter(
        [
            (1, 0, 0),
            (2, 0, 0),
            (None, 2, 2),
            (3, 200_000, 200_000),
            (4, 2, 0),
            (5, 3, 3),
            (5, 3, 3),
            (6, 0, 0),
        ]
    )
    assert all(map(has_own_columns, actual))
    assert mixed_stream(mixed_df).count() == 6


def test_empty_input(spark):
    assert mix_sources(table(spark, [], SCHEMA), [1]).collect() == []
