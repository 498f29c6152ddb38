import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clausemill.llm.substring_dedup import (
    _extract_chunks,
    _flag_duplicate_chunks,
    _resolve_and_repartition,
    _extract_candidate_windows,
    _with_ranges,
    _sample_frequent_digests,
    chunk_bounds,
    drop_repeated_passages,
)
from tests.compare import collect_dicts
from tests.llm.builders import (
    has_own_columns,
    get_physical_plan,
    table,
    with_clashing_columns,
    words,
)


def assert_equals_brute_force(
    spark, texts: list[list[str]], min_words: int, tasks: int, **options
) -> None:
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        windows = [
            tuple(text[start : start + min_words])
            for start in range(len(text) - min_words + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(min_words)
        }
        expected[doc_id] = (
            [word for pos, word in enumerate(text) if pos not in removed],
            len(removed),
        )
        seen.update(windows)
    documents = table(spark, list(enumerate(map(" ".join, texts)))).repartition(tasks)
    actual = collect_dicts(drop_repeated_passages(documents, min_words, **options))
    assert {
        row["doc_id"]: (row["text"].split(), row["removed_words"]) for row in actual
    } == expected


def test_insertion_changes_only_nearby_chunk_boundaries():
    hashes = np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64)
    before, after = (
        chunk_bounds(arr, np.array([0, len(arr)]), 10)
        for arr in (hashes, np.insert(hashes, 2000, 7))
    )
    assert np.diff(before).min() == 1 and np.diff(before).max() == 10
    assert before[before < 1990].tolist() == after[after < 1990].tolist()
    assert before[before > 2012].tolist() == (after[after > 2013] - 1).tolist()


def test_removes_exactly_the_long_duplicate_passages(many_tasks):
    rng, texts, duplicates = random.Random(0), [], {}
    for n in range(600):
        passage = words([25, 49, 50, 50, 120][n % 5], n) if n % 3 else words(60, 10_000)
        for copy_index in range(2):
            prefix, suffix = (
                [f"é{rng.random()}" for _ in range(rng.randint(0, 40))]
                for _ in range(2)
            )
            if len(passage) >= 50 and (copy_index or (n and n % 3 == 0)):
                duplicates[len(texts)] = passage
            texts.append(rng.choice([" ", "\n", "  "]).join(prefix + passage + suffix))
    actual = collect_dicts(
        drop_repeated_passages(table(many_tasks, list(enumerate(texts))).repartition(5))
    )
    assert len(actual) == len(texts)
    for row in actual:
        original = texts[row["doc_id"]]
        passage = duplicates.get(row["doc_id"])
        if passage is None:
            assert (row["text"], row["removed_words"], row["removed_spans"]) == (
                original,
                0,
                [],
            )
            continue
        [span] = row["removed_spans"]
        removed = original[span["start"] : span["end"]].split()
        assert removed == passage and row["removed_words"] == len(passage)
        assert row["text"] == original[: span["start"]] + original[span["end"] :]


@pytest.mark.parametrize("min_words", [3, 8, 50])
def test_removed_words_match_brute_force(many_tasks, min_words):
    rng = random.Random(min_words)
    source = words(150 * min_words, 1)

    def sample_excerpt() -> list[str]:
        start = rng.randrange(len(source))
        size = rng.randint(0, 3 * min_words)
        return (
            source[start : start + size]
            if rng.random() < 0.8
            else rng.choices("ab", [9, 1], k=size)
        )

    texts = [
        [word for _ in range(rng.randint(0, 5)) for word in sample_excerpt()]
        for _ in range(300)
    ]
    assert_equals_brute_force(many_tasks, texts, min_words, tasks=5)
    assert_equals_brute_force(many_tasks, texts, min_words, tasks=5, scout_every=3)


@pytest.mark.parametrize(("min_words", "tasks"), [(4, 3), (9, 24), (50, 1), (50, 24)])
def test_near_duplicates_and_periodic_texts_match_brute_force(
    many_tasks, min_words, tasks
):
    rng = random.Random(min_words + tasks)
    originals = [words(rng.randint(min_words - 1, 8 * min_words), n) for n in range(60)]
    originals += [
        words(period, period) * (6 * min_words // period)
        for period in (1, 2, 7, min_words + 1)
    ]

    def apply_random_edits(text: list[str]) -> list[str]:
        for _ in range(rng.choice([0, 0, 1, 3])):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + words(rng.randint(0, 2), pos)
                + text[pos + rng.choice([0, 1, min_words]) :]
            )
        return text

    texts = [apply_random_edits(rng.choice(originals)) for _ in range(300)]
    assert_equals_brute_force(many_tasks, texts, min_words, tasks)
    assert_equals_brute_force(many_tasks, texts, min_words, tasks, scout_every=2)


def test_exact_duplicates_skip_windowing_and_create_no_hot_keys(many_tasks):
    texts = [" ".join(words(400, n // 3)) for n in range(60)] + [
        "ha " * 20_000,
        "no " + "ha " * 20_000,
    ]
    documents = table(many_tasks, list(enumerate(texts))).repartition(4)
    chunks = _extract_chunks(documents, 50)
    windows = _extract_candidate_windows(
        _with_ranges(documents, _flag_duplicate_chunks(chunks)), 50
    )
    unresolved_counts = [
        Counter(row.digest for row in df.where("repeats IS NULL").collect())
        for df in (chunks, windows)
    ]
    assert max(unresolved_counts[0].values()) <= 4 and unresolved_counts[1].total() <= 4


def test_passage_in_every_document_does_not_skew_partitions(spark):
    """Use one document per batch so duplicates cannot be resolved within a batch, simulating a very large corpus."""
    session = spark.newSession()
    passage = words(60, 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    texts = [[f"head{n}", *passage, f"tail{n}"] for n in range(1200)]
    documents = table(session, list(enumerate(map(" ".join, texts)))).coalesce(4)
    frequent_digests = _sample_frequent_digests(documents, 50, scout_every=16)
    chunks = _resolve_and_repartition(_extract_chunks(documents, 50), frequent_digests)
    first_sampled_id = frequent_digests.agg(F.min("witness_id")).first()[0]
    for df in (
        chunks,
        _resolve_and_repartition(
            _extract_candidate_windows(
                _with_ranges(documents, _flag_duplicate_chunks(chunks)), 50
            ),
            frequent_digests,
        ),
    ):
        assignments = df.select("digest", F.spark_partition_id()).collect()
        digest_counts, partition_sizes = (
            Counter(column) for column in zip(*assignments)
        )
        assert max(digest_counts.values()) <= first_sampled_id + 1 < len(texts) / 10
        assert max(partition_sizes.values()) < 2 * len(assignments) / 32
    cleaned = drop_repeated_passages(documents, scout_every=16)
    assert dict(cleaned.select("doc_id", "removed_words").collect()) == {
        n: 60 * (n > 0) for n in range(1200)
    }


def test_texts_are_shuffled_once(many_tasks, sample_folder):
    cleaned = drop_repeated_passages(
        many_tasks.read.parquet(f"{sample_folder}/documents.parquet")
    )
    cleaned.collect()
    assert "ReusedExchange" in get_physical_plan(cleaned)


def test_handles_edge_case_rows(spark):
    passage, inner, long_text = (
        " ".join(words(count, count)) for count in (70, 80, 200_000)
    )
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, " \n", " \n"),
        (4, passage, passage),
        (4, passage, passage),
    ]
    cases += [
        (5, passage, ""),
        (5, passage, ""),
        (5, "own", "own"),
        (None, passage, ""),
    ]
    cases += [
        (6, f"{inner} {inner}", f"{inner} {inner}"),
        (7, long_text, long_text),
        (8, long_text, ""),
    ]
    cases += [(9, "ha " * 500, "ha " * 500), (10, "ha " * 400, " ")]
    documents = with_clashing_columns(
        table(spark, [case[:2] for case in cases]), "removed_words", "removed_spans"
    )
    actual = collect_dicts(drop_repeated_passages(documents))
    assert all(
        (row["removed_words"] > 0) == (row["removed_spans"] != []) for row in actual
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        (case[0], case[2]) for case in cases
    )
    assert all(map(has_own_columns, actual))


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(table(spark, [])).collect() == []
