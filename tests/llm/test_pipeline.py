from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clausemill.llm import mixing
from clausemill.llm.queries import MIX_SETTINGS
from clausemill.runtime import stage
from tests.compare import collect_dicts
from tests.llm.builders import has_own_columns, table, with_clashing_columns, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_all_stages(spark, docs) -> dict[str, list[dict]]:
    results = {}
    for name, transform in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = stage(transform(spark, docs, "unused"), name)
        assert docs.dtypes == input_dtypes or transform is corpus_pipeline.tokenize
        results[name] = collect_dicts(docs)
    return results


def test_each_stage_consumes_previous_stage_output(spark):
    texts = {n: " ".join(words(200, n)) + "\nAll rights reserved" for n in range(30)}
    texts |= {
        30: "Now: " + texts[0],
        31: None,
        32: "",
        33: "12 + 34",
        34: " ".join(words(50_000, 34)),
        None: "no id",
    }
    rows = [
        (n, text, "xx" if n else None, [None, "a", "b"][(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("score", "size", "position", "n_lines", "taken")
    }
    docs = with_clashing_columns(table(spark, rows + rows[5:6], SCHEMA)).withColumns(
        conflicting_columns
    )
    results = run_all_stages(spark, docs)

    def count_ids(stage_name: str) -> Counter:
        return Counter(row["doc_id"] for row in results[stage_name])

    assert (
        count_ids("language_id")
        == count_ids("line_dedup")
        == Counter([*range(31), 5, 34, None])
    )
    assert [
        row["doc_id"] for row in results["line_dedup"] if "All rights" in row["text"]
    ] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in results["line_dedup"])
    assert count_ids("near_dedup") == Counter([*range(30), 34, None])
    assert set(count_ids("mix_sources").values()) == {1, 2} and count_ids(
        "bpe_encode"
    ) == count_ids("mix_sources")
    assert all(
        has_own_columns(row) and row["score"] == row["size"] == "mine"
        for row in results["mix_sources"]
    )
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in results["bpe_encode"]
    )
    assert sorted(row["position"] for row in results["bpe_encode"]) == list(
        range(count_ids("mix_sources").total())
    )


def test_near_duplicates_are_still_dropped_after_line_dedup(spark, tmp_path):
    def make_page(seed: int, edited_lines: tuple = ()) -> str:
        lines = [
            words(60, 100 * seed + line)
            + [f"edit{edited_lines}"] * (line in edited_lines)
            for line in range(12)
        ]
        return "\n".join(map(" ".join, lines))

    body = " ".join(words(80, 1))
    menus = [" ".join(words(100, seed)) for seed in (2, 3)]
    retained = {
        0: "\n".join(menus),
        1: make_page(1),
        2: make_page(2),
        10: f"{menus[0]}\n{body}",
        21: make_page(3, (1,)),
    }
    duplicates = {
        3: make_page(1),
        4: make_page(1, (0, 5)),
        5: make_page(2, (7,)),
        6: make_page(2) + "\nHome",
        11: f"{menus[1]}\n{body} again",
    }
    duplicates |= {7: None, 8: " \n", 22: make_page(3, (2, 3))}
    rejected = {20: make_page(3)}
    rows = [
        (n, text, "xx", "web", None)
        for n, text in (retained | duplicates | rejected).items()
    ]
    table(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").where("doc_id != 20")
    docs = stage(corpus_pipeline.drop_shared_lines(spark, docs, str(tmp_path)), "lines")
    assert docs.count() == len(retained | duplicates)
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert deduped_df.dtypes == docs.dtypes and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == sorted(retained)


def test_tokenization_preserves_mix_order(many_tasks):
    rows = [
        (
            n,
            " ".join(words(5 + n % 7, n)) if n else None,
            None,
            [None, "a", "b"][n % 3],
            None,
        )
        for n in range(300)
    ]
    docs = table(many_tasks, rows, SCHEMA)
    mixed_df = stage(corpus_pipeline.mix_sources(many_tasks, docs, "unused"), "mix")
    tokenized_rows = corpus_pipeline.tokenize(many_tasks, mixed_df, "unused").collect()
    expected_df = mixing.mixed_stream(mixing.mix_sources(docs, **MIX_SETTINGS)).select(
        "position", "doc_id"
    )
    assert sorted((row.position, row.doc_id) for row in tokenized_rows) == sorted(
        map(tuple, expected_df.collect())
    )
    assert all(
        row.round_trips and (row.n_tokens == 0) == (row.doc_id == 0)
        for row in tokenized_rows
    )


def test_empty_input_passes_through_all_stages(spark):
    assert not any(run_all_stages(spark, table(spark, [], SCHEMA)).values())


def test_language_filter_on_unlabelled_input_drops_only_texts_without_letters(spark):
    docs = table(
        spark, [(1, "some words", None, None, 10), (2, "123", None, None, 3)], SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()
    ] == [1]


def test_sample_corpus_yields_one_and_a_half_epochs_of_tokens(spark, sample_folder):
    tokenized_df = corpus_pipeline.run(spark, sample_folder)
    n_rows, n_documents, all_round_trip = tokenized_df.agg(
        F.count("*"), F.count_distinct("doc_id"), F.bool_and("round_trips")
    ).first()
    assert (
        all_round_trip
        and 700 < n_documents < 930
        and n_rows == pytest.approx(1.5 * 925, rel=0.1)
    )
