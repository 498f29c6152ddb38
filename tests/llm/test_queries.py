"""Test the predefined queries on the sample tables against reference SQL, the tokenizers library and held-out labels."""

import os
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from clausemill.llm import queries, queries_sql
from tests.compare import assert_same_rows, collect_dicts, run_sql
from tests.llm.builders import table


@pytest.fixture(scope="module")
def documents(sample_folder) -> dict[int, dict]:
    return {row["doc_id"]: row for row in run_sql(sample_folder, "FROM documents")}


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.dedup_lines, queries_sql.LINE_DEDUP_SQL),
        (queries.search_embeddings, queries_sql.TOP_INNER_PRODUCTS_SQL),
        (queries.dedup_embeddings, queries_sql.EMBEDDING_COMPONENTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_folder, query, sql):
    assert_same_rows(
        collect_dicts(query(spark, sample_folder)), run_sql(sample_folder, sql)
    )


def test_embedding_components_match_reference_sql_with_many_edges(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[rng.integers(0, 30, 400)] + rng.normal(
        0, 0.15, (400, 16)
    )
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors.tolist())]
    table(spark, rows, "vec_id long, embedding array<float>, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = collect_dicts(queries.dedup_embeddings(spark, str(tmp_path)))
    assert 100 < sum(row["n_links"] > 0 for row in actual) < 400
    assert_same_rows(
        actual, run_sql(str(tmp_path), queries_sql.EMBEDDING_COMPONENTS_SQL)
    )


def test_url_rules_match_reference_sql_and_fall_back_to_reputation(
    spark, sample_folder
):
    verdicts_df = queries.filter_urls(spark, sample_folder)
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(
        collect_dicts(rule_verdicts_df),
        run_sql(sample_folder, queries_sql.URL_VERDICTS_SQL),
    )
    assert all(
        (row.verdict == "block") == (row.bad_rate_low > 0.5)
        for row in verdicts_df.where("rule IS NULL").collect()
    )


def test_token_digests_match_tokenizers_library(spark, sample_folder, documents):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    expected = []
    for doc_id, document in sorted(documents.items()):
        token_ids = tokenizer.encode(document["text"], add_special_tokens=False).ids
        hash_inputs = (
            ",".join(map(str, token_ids)),
            tokenizer.decode(token_ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert (
        sorted(map(tuple, queries.encode_and_decode(spark, sample_folder).collect()))
        == expected
    )


def test_language_accuracy_on_held_out_documents(spark, sample_folder, documents):
    actual = queries.identify_languages(spark, sample_folder).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in documents
    }
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"] for row in actual if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_shard_imbalance_is_bounded_by_largest_duplicate_group(
    spark, sample_folder, documents
):
    shard_sizes, group_sizes = Counter(), Counter()
    for row in queries.shard_documents(spark, sample_folder).collect():
        text = documents[row.doc_id]["text"].encode()
        assert (row.size, row.text_crc32, row.law, row.grown_shard) == (
            len(text) + 16,
            zlib.crc32(text),
            "bytes",
            None,
        )
        shard_sizes[row.shard] += row.size
        group_sizes[text] += row.size
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 40) <= max(group_sizes.values())
        for shard in range(40)
    )


def test_source_totals_are_within_one_document_of_target(spark, sample_folder):
    actual = queries.mix_sources(spark, sample_folder).collect()
    for source in {row.source for row in actual}:
        source_rows = [row for row in actual if row.source == source]
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)
