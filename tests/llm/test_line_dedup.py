import random
from collections import Counter

from clausemill.llm.line_dedup import drop_duplicate_lines
from tests.compare import collect_dicts
from tests.llm.builders import (
    has_own_columns,
    runs_python,
    table,
    with_clashing_columns,
)


def test_key_normalization_keep_first_and_edge_case_rows(spark):
    long_text = "\n".join(f"line number {n}" for n in range(30_000))
    cases = [
        (
            1,
            "Accept cookies\nshort\nAccept cookies",
            "Accept cookies\nshort\nAccept cookies",
            3,
            0,
        ),
        (2, "own\n \tACCEPT COOKIES\r\nshort\n", "own\nshort\n", 4, 1),
        (3, "accept cookies", "", 1, 1),
        (3, "accept cookies", "", 1, 1),
        (3, "the same id, other text", "the same id, other text", 1, 0),
        (
            4,
            "\u00a0accept cookies\nÉtat des lieux\n😀😀😀😀😀",
            "\u00a0accept cookies\nÉtat des lieux\n😀😀😀😀😀",
            3,
            0,
        ),
        (
            5,
            "état des lieux\nÉTAT DES LIEUX\n😀😀😀😀😀",
            "état des lieux\n😀😀😀😀😀",
            3,
            1,
        ),
        (6, None, None, 1, 0),
        (7, "", "", 1, 0),
        (None, "accept cookies\nwithout any id", "without any id", 2, 1),
        (8, long_text, long_text, 30_000, 0),
        (9, long_text + "\nthe end", "the end", 30_001, 30_000),
    ]
    documents = with_clashing_columns(
        table(spark, [case[:2] for case in cases]), "n_lines", "n_dropped"
    )
    deduped_df = drop_duplicate_lines(documents)
    actual = collect_dicts(deduped_df)
    assert Counter(
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in actual
    ) == Counter((case[0], *case[2:]) for case in cases)
    assert all(map(has_own_columns, actual)) and not runs_python(deduped_df)


def test_line_dedup_matches_python_reference(many_tasks):
    rng = random.Random(0)
    first_doc_by_key = {}
    rows = []
    expected = {}
    base_lines = [
        "",
        "short",
        "nine long",
        "ten chars.",
        "État des lieux",
        *(f"Sentence number {n}" for n in range(400)),
    ]
    for doc_id in range(300):
        cased_lines = [
            rng.choice([str, str.upper, str.lower])(line)
            for line in rng.choices(base_lines, k=rng.randint(1, 8))
        ]
        lines = [
            rng.choice(["", " ", "\t", "\u00a0"])
            + line
            + rng.choice(["", "\r", "\x0b "])
            for line in cased_lines
        ]
        keys = [line.encode().strip().lower().decode() for line in lines]
        keep_mask = [
            len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
            for key in keys
        ]
        rows.append((doc_id, "\n".join(lines)))
        expected[doc_id] = (
            "\n".join(line for line, keep in zip(lines, keep_mask) if keep),
            len(lines),
            keep_mask.count(False),
        )
    actual = drop_duplicate_lines(table(many_tasks, rows[::-1])).collect()
    assert {
        row.doc_id: (row.text, row.n_lines, row.n_dropped) for row in actual
    } == expected


def test_threshold_counts_distinct_documents_and_drops_all_copies_of_frequent_line(
    many_tasks,
):
    rows = [
        (n, f"on every page\nin a pair {n // 2}\nin a pair {n // 2}")
        for n in range(2000)
    ]
    deduped_df = drop_duplicate_lines(
        table(many_tasks, rows), min_documents=3, keep_first=False
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        n: text.split("\n", 1)[1] for n, text in rows
    }


def test_empty_input(spark):
    assert drop_duplicate_lines(table(spark, [])).collect() == []
