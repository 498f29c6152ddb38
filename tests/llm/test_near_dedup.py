import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clausemill.llm import bagminhash
from clausemill.llm.arrays import character_classes
from clausemill.llm.bagminhash import Bags, signatures
from clausemill.llm.near_dedup import (
    Likeness,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import collect_dicts
from tests.llm.builders import (
    has_own_columns,
    shuffle_write_bytes,
    smallest_reachable,
    table,
    with_clashing_columns,
    words,
)


def bag_of(text: str) -> Counter:
    tokens = text.lower().split()
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


def similarity(left: Counter, right: Counter) -> float:
    intersection_size = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection_size / (left.total() + right.total() - intersection_size)


def edited(original: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_positions = rng.sample(range(len(original)), n_edits)
    return [
        f"new{rng.random()}" if position in edit_positions else word
        for position, word in enumerate(original)
    ]


@pytest.mark.parametrize(
    "one, other",
    [
        ([1] * 50, [1] * 40),
        ([1], [2]),
        ([5, 3, 1], [6, 1, 1]),
        ([1000, 7], [300, 90]),
        ([10**9] * 3, [7 * 10**8] * 3),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other):
    elements = np.array([*range(len(one)), *range(len(other))], np.uint64)
    bags = Bags(elements, np.array(one + other), np.array([0, len(one), len(elements)]))
    expected = similarity(
        Counter(dict(enumerate(one))), Counter(dict(enumerate(other)))
    )
    match_rates = [
        np.equal(*signatures(bags, 128, seed << 32)).mean() for seed in range(300)
    ]
    expected_std = (expected * (1 - expected) / 128) ** 0.5
    assert np.mean(match_rates) == pytest.approx(
        expected, abs=4 * expected_std / 300**0.5
    )
    assert np.std(match_rates) == pytest.approx(expected_std, rel=0.2)


def test_similarities_are_exact_and_signatures_are_independent_of_batch_order(
    monkeypatch,
):
    monkeypatch.setattr(bagminhash, "_UNITS_PER_PRODUCT", 100)
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "B", "ab" * 9, "é\n"], k=rng.randint(0, 400)))
        for _ in range(60)
    ] + ["", "a"]
    bags, reversed_bags = (
        Bags.of_shingles(pa.array(batch), character_classes(), 5)
        for batch in (texts, texts[::-1])
    )
    assert bags.similarities(reversed_bags).tolist() == [
        similarity(bag_of(a), bag_of(b)) for a, b in zip(texts, texts[::-1])
    ]
    expected = [
        [similarity(bag_of(a), bag_of(b)) for b in texts[20:]] for a in texts[:30]
    ]
    assert (
        bags.similarity_matrix(np.arange(30), np.arange(20, len(texts))).tolist()
        == expected
    )
    assert (signatures(bags, 64) == signatures(reversed_bags, 64)[::-1]).all()


@pytest.mark.parametrize(
    "likeness", [Likeness(), Likeness(bands=12, band_rows=1, tile_rows=16)]
)
def test_clusters_match_all_pairs_reference(many_tasks, likeness):
    """The second config creates large, mixed LSH buckets, so tiled comparison must find edges the bucket leaders miss."""
    rng = random.Random(1)
    edit_chain = [words(150, 1)]
    template = words(120, 2)
    for _ in range(25):
        edit_chain.append(edited(edit_chain[-1], 3, rng))
    variants = [edited(template, rng.randint(1, 4), rng) for _ in range(120)]
    shared_prefix_docs = [
        template[:80] + words(60, 100 + n // 2) + [str(n)] for n in range(60)
    ]
    repetitive_docs = [words(10, 3) * repeats for repeats in (5, 10, 11, 40)]
    texts = [
        " ".join(tokens)
        for tokens in edit_chain
        + variants
        + shared_prefix_docs
        + repetitive_docs
        + variants[:5]
    ]
    rng.shuffle(texts)
    bags = list(map(bag_of, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if similarity(bags[a], bags[b]) >= 0.8
    ]
    actual = cluster_near_duplicates(
        table(many_tasks, list(enumerate(texts))), likeness
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == smallest_reachable(
        range(len(texts)), edges
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_five_percent_edit_config_finds_all_duplicates_without_false_positives(spark):
    rng = random.Random(2)
    boilerplate = words(20, 0)
    texts = []
    expected = []
    for n in range(200):
        original = words([60, 100, 300, 900][n % 4], 10 + n) + boilerplate
        n_edits = len(original) * (1 + n % 5) // 100
        evenly_edited = [
            f"new{n}" if position % 20 == 10 else word
            for position, word in enumerate(original)
        ]
        expected += [len(texts)] * 3
        texts += [original, edited(original, n_edits, rng), evenly_edited]
    config = Likeness.for_edits(0.05)
    actual = cluster_near_duplicates(
        table(spark, list(enumerate(map(" ".join, texts)))), config
    ).collect()
    assert (round(config.threshold, 2), config.bands, config.band_rows) == (0.57, 64, 3)
    assert [row.class_id for row in sorted(actual)] == expected
    with pytest.raises(ValueError, match="leave some shingles whole"):
        Likeness.for_edits(0.2)


def test_large_clusters_of_exact_and_near_duplicates(spark):
    near_text = " ".join(words(100, 4))
    exact_text = " ".join(words(100, 5))
    rows = [
        (n, [f"{near_text} {n}", exact_text, " ".join(words(20, 10 + n))][n % 3])
        for n in range(4500)
    ]
    actual = cluster_near_duplicates(table(spark, rows)).collect()
    assert {row.doc_id: row.class_id for row in actual} == {
        n: n if n % 3 == 2 else n % 3 for n in range(4500)
    }


def test_dropping_few_duplicates_does_not_shuffle_other_texts(many_tasks):
    rows = [(n, " ".join(words(500, n % 390))) for n in range(400)]
    deduped_df = drop_near_duplicates(table(many_tasks, rows + rows[:2]))
    bytes_before = shuffle_write_bytes(many_tasks)
    assert sorted(map(tuple, deduped_df.collect())) == rows[:390]
    assert (
        shuffle_write_bytes(many_tasks) - bytes_before
        < sum(len(text) for _, text in rows) / 5
    )


def test_edge_case_rows(spark):
    head = " ".join(words(30_000, 6))
    tail = " ".join(words(60_000, 7))
    retained_rows = [
        (1, None),
        (4, "Two words"),
        (6, "two other"),
        (7, "twice"),
        (8, "a"),
        (None, "twice"),
        (None, "twice"),
    ]
    retained_rows += [(10, f"{head} {tail}"), (12, f"{head} {head}")]
    duplicate_rows = [
        (2, ""),
        (3, " \n"),
        (5, "two  WORDS"),
        (7, "twice"),
        (8, "b"),
        (9, "b"),
        (11, f"{head} inserted {tail}"),
    ]
    documents = with_clashing_columns(table(spark, duplicate_rows + retained_rows))
    actual = collect_dicts(drop_near_duplicates(documents))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        retained_rows
    ) and all(map(has_own_columns, actual))
    cluster_ids = {2: 1, 3: 1, 5: 4, 9: 8, 11: 10}
    assert Counter(map(tuple, cluster_near_duplicates(documents).collect())) == Counter(
        (doc_id, cluster_ids.get(doc_id, doc_id), doc_id not in cluster_ids)
        for doc_id, _ in duplicate_rows + retained_rows
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []
