"""Test queries on a tiny synthetic corpus against hand-computed results."""

import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from clausemill.plans import datasets, index
from clausemill.plans import extract as extraction
from clausemill.queries import classify, corpus, extract, search
from clausemill.queries.inputs import Inputs
from clausemill.sources.store import StoredTable
from tests.builders import arrow_table, make_df, qa, collect_tuples
from tests.compare import assert_same_rows, collect_dicts, run_ahead

LAW, TERM = "Law?", "Term?"
# In article 4, "alpha" appears only in the first chunk and "end soon" only in the second.
LONG_TEXT = "alpha " + "x " * 520 + "end soon"


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


def article(
    article_id: int, filer_id: int | None, title: str, context: str, *qas: dict
) -> tuple:
    return (
        article_id,
        "train",
        filer_id,
        day(article_id),
        title,
        [{"context": context, "qas": list(qas)}],
    )


def make_reply_row(
    reply_id: int,
    model: str,
    article_id: int,
    clause: str,
    status: str,
    reply: str | None = None,
) -> tuple:
    return (reply_id, model, article_id, 0, clause, day(reply_id), status, reply)


def window(
    article_id: int, epoch_no: int, start: int, end: int, peak_logit: float
) -> tuple:
    """Build a span logits row whose start and end logits are zero except for one peak each.

    The token layout is [start, question, separator, separator, first word, second word, end].
    """
    return (
        article_id,
        0,
        0,
        0,
        epoch_no,
        *(
            [peak_logit * (pos == peak_pos) for pos in range(7)]
            for peak_pos in (start, end)
        ),
    )


def basis_vector(axis: int) -> list[float]:
    return np.eye(384)[axis].tolist()


TABLES = {
    "contract_types": [(0, "Lease"), (1, "Sale")],
    "clause_types": [(0, "Law"), (1, "Term")],
    "articles": [
        article(1, 7, "Lease 1", "Ohio rules", qa(LAW, "Ohio"), qa(TERM)),
        article(2, 7, "Lease 2", "Utah rules", qa(LAW, "Utah"), qa("Parties?")),
        article(3, None, "Lease 3", "no rules", qa(LAW)),
        article(
            4, 8, "Lease 4", LONG_TEXT, qa(TERM, "end soon", 1046), qa(LAW, "alpha")
        ),
        article(5, 8, "Lease 5", "rules"),
        article(6, 8, "Sale 1", "Ohio"),
    ],
    "llm_replies": [
        make_reply_row(1, "good", 1, "Law", "ok", "Texas"),
        make_reply_row(2, "good", 1, "Law", "ok", "Ohio"),
        make_reply_row(3, "good", 1, "Term", "ok", "ten years"),
        make_reply_row(4, "good", 2, "Law", "ok", "Not found."),
        make_reply_row(5, "good", 3, "Law", "ok", "no\nrules"),
        make_reply_row(6, "good", 4, "Term", "ok", None),
        make_reply_row(7, "good", 4, "Law", "timeout"),
        make_reply_row(8, "good", 4, "Law", "error"),
        make_reply_row(9, "dead", 1, "Law", "denied"),
    ],
    "class_logits": [
        (1, "a", 1, "Lease 1", [0.0, 1.0]),
        (2, "a", 1, "Lease 2", [1.0, 0.0]),
        (3, "a", 1, "Lease 3", [1.0, 1.0]),
        (4, "a", 1, "Sale 1", [0.0, 1.0]),
        (5, "b", 1, "Lease 1", [0.0, 1.0]),
        (6, "b", 2, "Lease 1", [1.0, 0.0]),
        (7, "b", 2, "Sale 1", [0.0, 1.0]),
        (8, "c", 1, "Sale 1", None),
    ],
    "span_logits": [
        window(1, 1, 4, 5, 2),
        window(2, 1, 1, 4, 2),
        window(3, 1, 0, 0, 2),
        window(1, 2, 5, 4, 1),
    ],
    "search_questions": [(1, "OHIO"), (2, "zebra"), (3, "Utah rules")],
    "token_vocab": [
        ("law", 4, basis_vector(0)),
        ("term", 5, basis_vector(0)),
        ("alpha", 6, basis_vector(0)),
        ("soon", 7, basis_vector(1)),
    ],
}

# Of the five contracts, four contain "rules"; every other term in Lease 1, 2 and 3 occurs in only one.
RARE = 1 + math.log(6 / 2)
COMMON = 1 + math.log(6 / 5)
VECTOR_NORM = math.sqrt(2 * RARE**2 + COMMON**2)

EXPECTED = {
    corpus.dataset_counts: [("train", 6, 6, 0, 5, 1, 2, 6, 6)],
    corpus.tag_clause: [
        (LAW, 4, 3, "Law"),
        (TERM, 2, 1, "Term"),
        ("Parties?", 1, 0, None),
    ],
    corpus.clause_register: [
        (
            "train",
            f"Lease {article_id}",
            clause,
            "Lease",
            status,
            clause_text,
            int(status == "present"),
        )
        for article_id, clause, status, clause_text in [
            *[
                (1, "Law", "present", "Ohio"),
                (2, "Law", "present", "Utah"),
                (4, "Law", "present", "alpha"),
            ],
            *[(3, "Law", "absent", None), (5, "Law", "not_asked", None)],
            *[(1, "Term", "absent", None), (4, "Term", "present", "end soon")],
            *[(article_id, "Term", "not_asked", None) for article_id in (2, 3, 5)],
        ]
    ],
    corpus.clause_coverage_by_type: [
        ("train", contract_type, *row)
        for contract_type in ("Lease", "ALL")
        for row in [("Law", 5, 4, 3, 0.75, 1.0), ("Term", 5, 2, 1, 0.5, 1.0)]
    ],
    corpus.filer_clause_profile: [
        (7, "Law", 2, 2, 2, "Utah"),
        (7, "Term", 1, 0, 0, None),
        (8, "Law", 1, 1, 1, "alpha"),
        (8, "Term", 1, 1, 1, "end soon"),
    ],
    classify.confusion_matrix: [
        ("a", 1, "Lease", "Lease", 2, 2 / 3, "Lease 2"),
        ("a", 1, "Lease", "Sale", 1, 1 / 3, "Lease 1"),
        ("a", 1, "Sale", "Sale", 1, 1.0, "Sale 1"),
        ("b", 1, "Lease", "Sale", 1, 1.0, "Lease 1"),
        ("b", 2, "Lease", "Lease", 1, 1.0, "Lease 1"),
        ("b", 2, "Sale", "Sale", 1, 1.0, "Sale 1"),
    ],
    classify.compare_classifiers: [
        ("a", 1, 2, 0.5, 1 / 3),
        ("b", 2, 2, 1.0, 1.0),
        ("c", None, 0, None, None),
    ],
    extract.decode_span: [
        (1, 0, 0, 1, 4, 5, "Ohio rules"),
        (2, 0, 0, 1, 1, 4, "Law? Utah"),
        (3, 0, 0, 1, 0, 0, "NOT FOUND"),
        (1, 0, 0, 2, 5, 4, "NOT FOUND"),
    ],
    extract.decode_all_windows: [
        (1, 0, 0, 1, 0, 4.0, 0.0, "Ohio rules"),
        (2, 0, 0, 1, 0, 2.0, 0.0, "Utah"),
        (3, 0, 0, 1, 0, 0.0, 4.0, "NOT FOUND"),
        (1, 0, 0, 2, 0, 1.0, 0.0, "Ohio"),
    ],
    extract.select_span_checkpoint: [
        (1, 3, math.log(6 + math.e**2) - (1 + 1 + 2) / 3, True),
        (2, 1, math.log(6 + math.e) - 1 / 2, False),
    ],
    extract.compare_extractors: [
        ("good", 1, "Law", 3, 1, 0, 2, 0),
        ("good", 2, "Law", 1, 0, 1, 0, 0),
    ],
    extract.pending_extractions: [
        ("good", 4, 0, "Law", 2, "error"),
        ("dead", 1, 0, "Law", 1, "denied"),
        *[("dead", article_id, 0, "Law", 0, None) for article_id in (2, 3, 4)],
        *[("dead", article_id, 0, "Term", 0, None) for article_id in (1, 4)],
    ],
    extract.extraction_accuracy: [
        ("good", "Law", 3, 1 / 3, 1 / 3, 1, 1),
        ("good", "Term", 2, 0.5, 0.0, 1, 0),
        ("good", "ALL", 5, 0.4, 0.2, 2, 1),
        ("dead", "ALL", 0, None, None, 0, 0),
    ],
    extract.reply_grounding: [
        ("good", "Law", 0, 1, 1, 1, 0, 1.0),
        ("good", "Term", 1, 0, 0, 0, 1, 0.0),
        ("good", "ALL", 1, 1, 1, 1, 1, 2 / 3),
    ],
    search.retrieval_recall: [("Law", 1, 1.0, 1.0, 1.0), ("Term", 1, 0.0, 1.0, 0.5)],
    search.keyword_search: [
        (1, 1, "Lease 1", RARE / VECTOR_NORM),
        (3, 1, "Lease 2", 1.0),
        (3, 2, "Lease 5", COMMON / VECTOR_NORM),
        (3, 3, "Lease 1", (COMMON / VECTOR_NORM) ** 2),
        (3, 4, "Lease 3", (COMMON / VECTOR_NORM) ** 2),
    ],
}


@pytest.fixture(scope="module")
def tiny_folder(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tiny")
    for name, rows in TABLES.items():
        pq.write_table(arrow_table(rows, name), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(request, spark, tiny_folder):
    with run_ahead(
        request, "query", lambda query: collect_dicts(query(spark, tiny_folder))
    ) as futures:
        yield futures


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(results, query):
    actual = results[query].result()
    assert_same_rows(
        actual, [dict(zip(actual[0], row, strict=True)) for row in EXPECTED[query]]
    )


def test_writes_label_dictionary(spark, output):
    contract_types = make_df(
        spark, [("Sale",), ("Lease",), ("Sale",), ("Sale",)], "contract_type string"
    )
    datasets.write_label_dictionary(contract_types, output)
    assert collect_tuples(StoredTable(spark, f"{output}/labels").read()) == [
        ("Lease", 0, 2.0),
        ("Sale", 1, 2 / 3),
    ]


def test_pending_requests_are_partitioned_by_model(spark, tiny_folder, output):
    inputs = Inputs(spark, tiny_folder)
    extraction.write_pending_requests(
        inputs.read("llm_replies"), inputs.evaluated(), output
    )
    (location,) = StoredTable(spark, f"{output}/pending").locations()
    row_counts = {
        partition.name: pq.read_table(partition).num_rows
        for partition in Path(location).glob("model=*")
    }
    assert row_counts == {"model=good": 1, "model=dead": 6}


def test_writes_cluster_centroids(spark, output):
    points = [[1.0, 0.0], [3.0, 0.0], [100.0, 1.0], [100.0, 2.0], [100.0, 6.0]]
    chunks = make_df(
        spark,
        [(f"c{i}", None, None, None, point) for i, point in enumerate(points)],
        "stored_chunks",
    )
    assignments = index.cluster_collection(chunks, output, n_cells=2, dimensions=2)
    with_centroids = assignments.join(
        StoredTable(spark, f"{output}/cells").read(), "cell"
    )
    centroid_a, centroid_b = [2.0, 0.0], [100.0, 3.0]
    expected = [
        ("c0", centroid_a, 1.0),
        ("c1", centroid_a, 1.0),
        ("c2", centroid_b, 4.0),
        ("c3", centroid_b, 1.0),
        ("c4", centroid_b, 9.0),
    ]
    assert collect_tuples(with_centroids, "chunk_id", "mean", "distance") == expected
