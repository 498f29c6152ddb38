"""Check the physical plans of expensive jobs for file scans, shuffles and Python UDF calls."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from clausemill.functions import ngrams
from clausemill.operators import terms
from clausemill.plans import classify
from clausemill.queries import corpus, search
from clausemill.queries.inputs import Inputs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def staged(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of each table staged during the test, keyed by staging name."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        plans[path.split("/")[-1].rpartition("-")[0]] = plan_of(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_dataset_counts_scans_text_once_without_shuffling_it(spark, odd_folder, staged):
    assert "paragraphs" not in plan_of(corpus.dataset_counts(spark, odd_folder))
    (staged_plan,) = staged.values()
    assert staged_plan.count("FileScan") == 1 and "Exchange" not in staged_plan


def test_deliveries_are_parsed_without_shuffling_file_contents(
    spark, odd_folder, staged
):
    corpus.load_contracts(spark, odd_folder)
    post_read_plan, pre_read_plan = re.split(
        "MapInArrow read_files.*", staged["checked-files"]
    )
    assert "Exchange" not in post_read_plan and "content#" not in pre_read_plan


def test_paragraphs_are_embedded_and_counted_in_single_udf_call(spark, odd_folder):
    (udf_calls,) = re.findall(
        r"ArrowEvalPython \[(.*?)\]",
        plan_of(search.embed_paragraphs(spark, odd_folder)),
    )
    assert udf_calls.count("(") == 1


def test_keyword_search_joins_on_terms_and_shuffles_only_top_scores(spark, odd_folder):
    post_join_plan, _ = plan_of(search.keyword_search(spark, odd_folder)).split(
        "BroadcastHashJoin [term_index", 1
    )
    assert post_join_plan.count("Exchange") == 1 and re.search(
        r"WindowGroupLimit .* Partial", post_join_plan
    )


def test_train_baseline_tokenizes_each_text_once(
    spark, odd_folder, output, monkeypatch
):
    n_tokenized = spark.sparkContext.accumulator(0)
    split_tokens = ngrams.split_tokens

    def count_and_split(texts):
        n_tokenized.add(len(texts))
        return split_tokens(texts)

    monkeypatch.setattr(terms, "split_tokens", count_and_split)
    contracts = (
        Inputs(spark, odd_folder).labelled().where("corpus IN ('train', 'test')")
    )
    classify.train_baseline(contracts, output, folds=2)
    assert n_tokenized.value == contracts.whole.count() + (
        contracts.parts.count() if contracts.parts else 0
    )
