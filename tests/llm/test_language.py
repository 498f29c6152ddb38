import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from clausemill.llm.crf import forward_backward
from clausemill.llm.language import (
    _sample_training_runs,
    fit_language_model,
    identify_languages,
)
from tests.compare import collect_dicts
from tests.llm.builders import (
    has_own_columns,
    get_physical_plan,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two have the word "ma" and some syllables in common.
SYLLABLES = {
    "aa": "ma ma ko ri tu len sha pi".split(),
    "bb": "ma ma ko zü ber nacht vo len".split(),
    "cc": "कि ता बें ही नों".split(),
}


def generate_text(language: str, n_words: int, rng: random.Random) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(language, 40, rng), language)
        for n, language in enumerate(["aa"] * 400 + ["bb", "cc"] * 100)
    ]
    rows += [
        (None, "ko ri", "aa"),
        (1, None, "dd"),
        (2, "123", "dd"),
        (3, "without label", None),
    ]
    return fit_language_model(
        with_clashing_columns(table(spark, rows, SCHEMA)), max_examples=300
    )


def test_posterior_matches_brute_force_sum_over_paths():
    rng = np.random.default_rng(0)
    emissions = rng.uniform(0.1, 1, (3, 10))
    transitions = rng.uniform(0.1, 3, (3, 3))
    bounds = [0, 5, 6, 10]
    label_marginals = np.zeros((3, 10))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        steps = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = emissions[paths, steps].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum()):
            label_marginals[path, steps] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    posterior = forward_backward(emissions, transitions, np.isin(np.arange(10), bounds))
    assert np.allclose(posterior.labels, label_marginals) and np.allclose(
        posterior.moves, transition_counts
    )


def test_forward_backward_propagates_evidence_across_long_sequence():
    emissions = np.ones((2, 1000))
    transitions = np.array([[1, 1e-4], [1e-4, 1]])
    emissions[1, 500] = 1e-12
    marginals = forward_backward(emissions, transitions, np.arange(1000) == 0).labels[0]
    assert np.allclose(
        marginals, (1 + ((1 - 1e-4) / (1 + 1e-4)) ** np.abs(np.arange(1000) - 500)) / 2
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(1)
    rows = [
        (n, generate_text(language, 15, rng).upper(), language)
        for n, language in enumerate(list(SYLLABLES) * 100)
    ]
    predictions_df = identify_languages(table(spark, rows, SCHEMA), model)
    assert model.languages == list(SYLLABLES) and "Exchange" not in get_physical_plan(
        predictions_df
    )
    assert predictions_df.where("lang = lang_pred AND score > 0.8").count() >= 297


def test_code_switched_text_is_labelled_word_by_word(spark, model):
    first = "Kori tusha ma pitu ma ma shari"
    second = "zübervo nachtzü ma vober"
    text = f"😀 {first}, {second}; किता बेंही नोंकि!"
    [row] = identify_languages(table(spark, [(1, text)]), model).collect()
    assert [(text[start:end], language) for start, end, language in row.lang_spans] == [
        (first, "aa"),
        (second, "bb"),
        ("किता बेंही नोंकि", "cc"),
    ]
    assert (row.lang_pred, row.n_words) == ("aa", 14) and row.score == pytest.approx(
        0.5, abs=0.08
    )


def test_edge_case_rows(spark, model):
    rng = random.Random(2)
    long_text = (
        generate_text("aa", 20_000, rng) + " " + generate_text("bb", 80_000, rng)
    )
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 + 3 \u0301 😀", "und"),
        (None, "zübernacht", "bb"),
    ]
    cases += [
        (4, "shapitu", "aa"),
        (4, "shapitu", "aa"),
        (5, long_text, "bb"),
        (6, "sha" * 100_000, "aa"),
    ]
    documents = with_clashing_columns(
        table(spark, cases, SCHEMA), "lang_pred", "score", "n_words", "lang_spans"
    )
    actual = collect_dicts(identify_languages(documents, model))
    assert Counter(
        (row["doc_id"], row["text"], row["lang_pred"]) for row in actual
    ) == Counter(cases)
    assert all(
        (row["score"] == 0) == (row["lang_pred"] == "und") and row["score"] <= 1
        for row in actual
    )
    assert all(map(has_own_columns, actual))
    assert identify_languages(table(spark, []), model).collect() == []


def test_sampling_caps_row_count_without_truncating_texts(many_tasks):
    rows = [
        (n, " ".join(f"w{n}.{k}" for k in range(1 + 37 * n)), "aa" if n % 4 else "bb")
        for n in range(80)
    ]
    runs_df, n_runs, languages = _sample_training_runs(
        table(many_tasks, rows + rows[:10], SCHEMA), 30, 20
    )
    actual = runs_df.collect()
    sampled_ids = {int(row.run[1:].split(".")[0]) for row in actual}
    assert (n_runs, languages) == (len(actual), ["aa", "bb"])
    assert Counter(rows[n][2] for n in sampled_ids) == {"aa": 15, "bb": 15}
    assert Counter(" ".join(row.run for row in actual).split()) == Counter(
        " ".join(rows[n][1] for n in sampled_ids).split()
    )


def test_model_learns_words_at_end_of_long_texts(spark):
    common_prefix = "ma ko len " * 3000
    rows = [
        (
            n,
            common_prefix + ("tusha pitu " if n % 2 else "zübervo nachtzü ") * 20,
            "ba"[n % 2] * 2,
        )
        for n in range(10)
    ]
    model = fit_language_model(table(spark, rows, SCHEMA))
    predictions = identify_languages(
        table(spark, [(1, "pitu tusha"), (2, "nachtzü zübervo")]), model
    ).collect()
    assert {row.doc_id: row.lang_pred for row in predictions if row.score > 0.9} == {
        1: "aa",
        2: "bb",
    }


def test_model_is_independent_of_task_count(many_tasks, monkeypatch):
    rng = random.Random(3)
    rows = [
        (n, generate_text(language, 200, rng), language)
        for n, language in enumerate(list(SYLLABLES) * 20)
    ]
    single_task_model = fit_language_model(table(many_tasks, rows, SCHEMA), epochs=1)
    monkeypatch.setattr("clausemill.llm.language._SEQUENCES_PER_TASK", 5)
    multi_task_model = fit_language_model(
        table(many_tasks, rows[::-1], SCHEMA).repartition(7), epochs=1
    )
    assert (
        np.allclose(single_task_model.weights, multi_task_model.weights, atol=1e-3)
        and np.abs(single_task_model.weights).max() > 0.05
    )
    assert np.allclose(
        single_task_model.transitions, multi_task_model.transitions, atol=1e-3
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    model = fit_language_model(table(spark, [], SCHEMA))
    [row] = identify_languages(table(spark, [(1, "some words")]), model).collect()
    assert (row.lang_pred, row.score, row.n_words) == ("und", 0, 2)
