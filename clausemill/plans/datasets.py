"""Jobs that write training and validation sets for fine-tuning.

Each job writes a single ``examples`` table partitioned by split, so a rerun overwrites all splits together.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausemill.functions.text import SlidingWindow
from clausemill.models.interfaces import Tokenizer
from clausemill.operators.contracts import Contracts
from clausemill.operators.labels import Labels
from clausemill.operators.questions import (
    QUESTION_KEY,
    get_clause_paragraphs,
    explode_by_question,
)
from clausemill.operators.splits import (
    SEED,
    TRAIN,
    VALIDATION,
    VALIDATION_SHARE,
    grouped_split,
    validation_split,
)
from clausemill.operators.tokens import MAX_LENGTH, tokenize_texts
from clausemill.operators.windows import QA_WINDOW, WINDOW_KEY, qa_windows
from clausemill.runtime import materialize, run_concurrently
from clausemill.session import unsorted_writes
from clausemill.sources.store import StoredTable
from clausemill.taxonomy import CLAUSE_TYPES

SKIPPED = "skipped"
SUBSETS = (TRAIN, VALIDATION, SKIPPED)


def write_label_dictionary(contracts: DataFrame, output: str) -> Labels:
    """Assign a label index to each contract type and write the mapping to ``output/labels``."""
    labels = Labels.fit(contracts)
    StoredTable(contracts.sparkSession, f"{output}/labels").replace(
        labels.dictionary(contracts.sparkSession)
    )
    return labels


def prepare_classifier_dataset(
    contracts: Contracts,
    tokenizer: Tokenizer,
    output: str,
    validation_fraction: float = VALIDATION_SHARE,
    seed: int = SEED,
    max_length: int = MAX_LENGTH,
) -> DataFrame:
    """Tokenize and write one corpus's labelled contracts, with a train/validation split stratified by type."""
    spark = contracts.spark
    leading_texts = materialize(contracts.openings(max_length))
    labels, split = run_concurrently(
        spark,
        lambda: write_label_dictionary(leading_texts, output),
        lambda: validation_split(
            leading_texts, ["filename"], "contract_type", validation_fraction, seed
        ),
    )
    tokenized = tokenize_texts(labels.encode(leading_texts), tokenizer, max_length)
    examples = tokenized.select(
        "filename", split.alias("split"), "label", "input_ids", "attention_mask"
    )
    return StoredTable(spark, f"{output}/examples").replace(
        examples, ["split"], notes={"labels": labels.names}
    )


def prepare_qa_dataset(
    articles: DataFrame,
    tokenizer: Tokenizer,
    output: str,
    window: SlidingWindow = QA_WINDOW,
    seed: int = SEED,
    clause_types: Sequence[str] = CLAUSE_TYPES,
    split_by_contract: bool = False,
) -> DataFrame:
    """Write the clause questions as span-labelled token windows, with per-split counts in ``output/counts``.

    Splits are assigned before windowing, per question by default or per title if ``split_by_contract`` is set.
    Questions that yield no window are written to the ``skipped`` partition with a ``skip_reason``.
    """
    spark = articles.sparkSession
    paragraphs = get_clause_paragraphs(articles, clause_types)
    if split_by_contract:
        split = grouped_split(
            materialize(paragraphs.select("article_id", "title")), seed=seed
        )
    else:
        split = validation_split(
            materialize(explode_by_question(paragraphs).select(*QUESTION_KEY)),
            QUESTION_KEY,
            seed=seed,
        )
    windows = qa_windows(paragraphs, tokenizer, window, keep_skipped=True).withColumn(
        "split", split
    )
    columns = [
        *WINDOW_KEY,
        "split",
        "input_ids",
        "attention_mask",
        "start_position",
        "end_position",
    ]
    subset = F.when(F.col("skip_reason").isNull(), F.col("split")).otherwise(SKIPPED)
    examples = windows.select(*columns, "skip_reason", subset.alias("subset"))
    # Skip the sort on write: padded windows are many times larger than their text, too large for a task to sort in memory.
    with unsorted_writes(spark, len(SUBSETS)):
        stored_examples = StoredTable(spark, f"{output}/examples").replace(
            examples, partition_by=["subset"]
        )
    counts = stored_examples.groupBy("split").agg(
        F.expr("count_if(coalesce(window_no, 0) = 0) AS examples"),
        F.count("skip_reason").alias("skipped"),
        F.count("window_no").alias("windows"),
    )
    StoredTable(spark, f"{output}/counts").replace(counts)
    return stored_examples.where(F.col("subset") != SKIPPED).select(*columns)
