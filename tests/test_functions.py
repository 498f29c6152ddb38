"""Test column functions against hand-computed cases and plain Python equivalents."""

import copy
import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clausemill.functions import corpus_json, text, vectors
from clausemill.functions.answers import matches_gold, nearest_occurrence
from clausemill.functions.corpus_json import parse_corpus_file
from clausemill.functions.keywords import title_type
from clausemill.operators.chunks import word_chunks
from clausemill.taxonomy import CONTRACT_TYPES
from tests.builders import make_df

ALL_SPACES = "".join(chr(point) for point in range(0x10000) if chr(point).isspace())
SHORT_TEXT = st.text("a📎", min_size=1, max_size=3)
batch_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate(spark, rows, schema, expression) -> list:
    return [row[0] for row in make_df(spark, rows, schema).select(expression).collect()]


@batch_settings
@given(
    st.lists(
        st.text(ALL_SPACES + "ab📎\u200b\u180e" * 6, max_size=30),
        min_size=30,
        max_size=30,
    )
)
def test_text_functions_match_python(spark, samples):
    window = text.SlidingWindow(7, 3)
    results = F.struct(
        text.words("t"),
        text.strip("t"),
        text.first_words("t", 2),
        text.character_windows("t", window),
    )
    for sample, actual in zip(
        samples, evaluate(spark, [(sample,) for sample in samples], "t string", results)
    ):
        words, stripped, first_words, windows = actual
        assert (words, stripped, first_words.split()) == (
            sample.split(),
            sample.strip(),
            sample.split()[:2],
        )
        assert windows == [
            sample[start : start + 7] for start in range(0, max(len(sample) - 3, 1), 4)
        ]


@batch_settings
@given(
    st.lists(
        st.tuples(st.text("a📎", max_size=9), SHORT_TEXT, st.integers(-3, 45)),
        min_size=40,
    )
)
def test_nearest_occurrence_matches_brute_force(spark, cases):
    actual = evaluate(
        spark,
        cases,
        "c string, t string, o bigint",
        nearest_occurrence(*map(F.col, "cto")),
    )
    for (context, substring, offset), result in zip(cases, actual):
        positions = [
            pos for pos in range(len(context)) if context.startswith(substring, pos)
        ]
        assert result == min(positions, key=lambda pos: abs(pos - offset), default=None)


def test_title_type_returns_first_listed_match(spark):
    expected = {
        "x-SUPPLY AGREEMENT": ("Supply Agreement", "Supply Agreement"),
        "Supply Agreement and Agency Agreement": (
            "Agency Agreement",
            "Agency Agreement",
        ),
        "Sponsorship Agreement": ("IP Agreement", "Sponsorship Agreement"),
        "Distributorship Agreement": ("IP Agreement", "Unknown"),
        "_co-branding agreement2": ("Co-Branding Agreement", "Unknown"),
        "Services Agreement": ("Unknown", "Unknown"),
        "License_Agreement": ("Unknown", "Unknown"),
        None: ("Unknown", "Unknown"),
    }
    expr = F.struct(
        title_type("t", CONTRACT_TYPES),
        title_type("t", CONTRACT_TYPES, whole_words=True),
    )
    assert evaluate(spark, [(title,) for title in expected], "t string", expr) == list(
        expected.values()
    )


def test_keywords_are_matched_literally(spark):
    types = ["R&D (it's) \\E.*", "a.c"]
    rows = [("x r&d (IT'S) \\e.* y",), ("abc",)]
    assert evaluate(
        spark, rows, "t string", title_type("t", types, whole_words=True)
    ) == [types[0], "Unknown"]


def test_word_chunks_follows_stride_and_drops_short_chunks(spark):
    expected = {
        0: [],
        10: [],
        11: [0],
        450: [0],
        460: [0],
        500: [0, 450],
        1000: [0, 450, 900],
    }
    rows = [("word " * count,) for count in expected]
    assert evaluate(spark, rows, "t string", word_chunks("t")["word_offset"]) == list(
        expected.values()
    )


@pytest.mark.parametrize("overlap", [-1, 500, 501])
def test_sliding_window_rejects_invalid_overlap(overlap):
    with pytest.raises(ValueError, match="overlap"):
        text.SlidingWindow(500, overlap)


def test_answer_matching(spark):
    expected = {
        ("NOT FOUND", "Clause not found."): (True, True),
        ("NOT FOUND", ""): (False, False),
        ("Ohio law", "under Ohio law only"): (True, True),
        ("Ohio law", "\tOhio\n"): (True, True),
        ("Ohio law", "ohio law"): (False, False),
        ("Ohio law", "Ohio  law"): (False, False),
        ("Ohio law", "NOT FOUND"): (False, False),
        ("Ohio law", "\x1f"): (True, False),
    }
    expr = F.struct(
        *(matches_gold(F.col("g"), F.col("p"), strict) for strict in (False, True))
    )
    assert evaluate(spark, list(expected), "g string, p string", expr) == list(
        expected.values()
    )


def test_detects_invalid_vectors(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
        [None, None],
    ]
    rows = [(vector,) for vector in [[0.0, -2.0], [0.0, -0.0], *invalid]]
    actual = evaluate(
        spark,
        rows,
        "v array<float>",
        F.struct(vectors.is_finite("v", 2), vectors.is_searchable("v", 2)),
    )
    assert actual == [(True, True), (True, False)] + [(False, False)] * len(invalid)


def test_softmax_is_stable_for_large_logits_and_argmax_picks_first_tie(spark):
    expr = F.struct(vectors.argmax("v"), vectors.top_probability("v"))
    tied, empty = evaluate(spark, [([-5e3, 9e3, 9e3],), ([],)], "v array<double>", expr)
    assert (tuple(tied), empty) == ((1, pytest.approx(0.5)), (None, None))


def _mutations(node, path=()):
    """Yield (path, old, new) for each way to delete one value (new is ``...``) or replace it with a JSON value."""
    children = (
        node.items()
        if isinstance(node, dict)
        else enumerate(node) if isinstance(node, list) else ()
    )
    for key, child in children:
        for value in (..., None, True, 7, 1.5, "", "7", [], [1], [[]], {}):
            yield (*path, key), child, value
        yield from _mutations(child, (*path, key))


def test_schema_violations_are_reported_as_bad_layout(spark):
    question = {
        "question": "q",
        "is_impossible": False,
        "answers": [{"text": "a", "answer_start": 0}],
    }
    valid_doc = {
        "data": [{"title": "t", "paragraphs": [{"context": "c", "qas": [question]}]}]
    }
    bodies, expected = [], []
    for (*parent_keys, key), old, new in _mutations(valid_doc):
        mutated_doc = parent = copy.deepcopy(valid_doc)
        for parent_key in parent_keys:
            parent = parent[parent_key]
        parent[key] = new
        if new is ...:
            del parent[key]
        is_optional = key == "is_impossible" or (isinstance(key, int) and new is ...)
        is_same_type = type(new) is type(old) and new not in ([1], [[]], {})
        bodies.append((json.dumps(mutated_doc),))
        expected.append(
            "ok"
            if is_same_type or (new in (..., None) and is_optional)
            else "bad_layout"
        )
    assert (
        evaluate(
            spark, bodies, "body string", parse_corpus_file(F.col("body"))["status"]
        )
        == expected
    )


def test_only_a_single_standard_json_object_is_readable(spark):
    # Synthetic files, deliberately malformed.
    unreadable = [
        None,
        "",
        "null",
        "1",
        "[]",
        '{"data": []',
        '{"data": []} x',
        '{"data": []}]',
        '{"data": []},{}',
    ]
    unreadable += [
        "{'data': []}",
        '{"data": [], "x": NaN}',
        '{"data": [],}',
        '{"data": [], "x": "\\q"}',
    ]
    unreadable += [
        '[{"data": []}]',
        '1], "values": [{}, {"data": []}',
        '{"data": []}]}',
    ]
    readable = [' {"data": []}\r\n', '{"data": [], "data": []}']
    readable += ['{"marker": {"a": [1]}, "misfit": 1, "d\\u0061ta": []}']
    rows = [(body,) for body in unreadable + readable]
    statuses = evaluate(
        spark, rows, "body string", parse_corpus_file(F.col("body"))["status"]
    )
    assert statuses == ["unreadable"] * len(unreadable) + ["ok"] * len(readable)


def test_possible_oversized_string_raises_instead_of_rejecting_file(spark, monkeypatch):
    monkeypatch.setattr(corpus_json, "_MAX_VALUE_BYTES", 100)
    status = parse_corpus_file(F.col("body"))["status"]
    # Synthetic file with a deliberate type mismatch.
    mistyped = '{"data": [{"title": "Lease", "paragraphs": 1}]}'
    padding = " " * 100
    assert evaluate(
        spark, [(mistyped,), ('{"data": []}' + padding,)], "body string", status
    ) == ["bad_layout", "ok"]
    with pytest.raises(Exception, match="128 MiB.*Lease"):
        evaluate(spark, [(mistyped + padding,)], "body string", status)
