"""Pipeline that turns raw documents into a tokenized training mix using the ``clausemill.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns. Each stage's output is written to the shared directory and
read back, so losing an executor never recomputes an earlier stage. Texts are never truncated, extra columns may have
any name, and empty input produces empty output at every stage.

The stages cap Arrow batches at ``ARROW_BATCH_BYTES`` unless the session already sets a limit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausemill.llm import bpe, language, line_dedup, mixing, near_dedup
from clausemill.llm.queries import MIX_SETTINGS, read_table
from clausemill.llm.relational import with_storage_position, stage_narrow, anti_join_ids
from clausemill.runtime import stage
from clausemill.sources.tables import Tables

MIN_LANGUAGE_SHARE = 0.5
ARROW_BATCH_BYTES = 4 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which a single language accounts for at least half of the words.

    The model is fit on rows with a ``lang`` label. Null texts and texts without letters are always dropped; if no
    row is labeled, all others are kept. Rows are scored on text alone, so duplicate rows and null ids, labels and
    sources do not affect the result.
    """
    _limit_arrow_batch_size(spark)
    model = language.fit_language_model(docs)
    scored = language.identify_languages(
        _alias_passthrough_columns(docs, "text"), model
    )
    is_accepted = (
        F.col("score") >= MIN_LANGUAGE_SHARE
        if model.languages
        else F.col("n_words") > 0
    )
    return _restore_columns(scored.where(is_accepted), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the lowest-id document, and recompute ``n_chars``.

    No rows are dropped, and null texts stay null. Rows with the same id count as one document; null ids sort last.
    """
    cleaned = _restore_columns(
        line_dedup.drop_duplicate_lines(
            _alias_passthrough_columns(docs, "doc_id", "text")
        ),
        docs,
    )
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, comparing both original and current texts.

    Line dedup reduces a near-duplicate to its edited lines, which no longer resemble the original. Documents are
    therefore clustered first by their original text in the ``documents`` table, if it exists. The remaining ones
    are clustered by their current text, which catches duplicates that differed only in boilerplate.

    Null and blank texts are dropped. For duplicate ids the text that sorts first is kept; null-id rows are all kept.
    """
    _limit_arrow_batch_size(spark)
    if Tables(spark, sf_dir).has("documents"):
        docs = _drop_original_near_duplicates(
            docs, read_table(spark, sf_dir, "documents")
        )
    return near_dedup.drop_near_duplicates(docs.where(F.col("text").rlike(r"(?U)\S")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document as many times as the mix samples it (0, 1 or 2), sorted in training order.

    A null source counts as its own source, and null or empty texts use no budget. Identical rows are sampled
    together, and ties in finish time are broken by a seeded shuffle, so the output is deterministic.
    """
    mix = mixing.mix_sources(
        _alias_passthrough_columns(docs, "doc_id", "source", "text"), **MIX_SETTINGS
    )
    return _restore_columns(mixing.mixed_stream(mix).orderBy("position"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` (empty for a null text), token count, and whether decoding restores the text.

    ``position`` is the row's zero-based index in the stored mix; it gives the training order and distinguishes
    repeated rows. Only ``doc_id``, ``lang`` and ``source`` are passed through, including nulls.
    """
    _limit_arrow_batch_size(spark)
    df = with_storage_position(docs, "doc_id", "lang", "source", "text")
    df = df.withColumn("digest", F.md5(F.coalesce("text", F.lit(""))))
    return bpe.round_trip(df, bpe.load_vocabulary()).select(
        "doc_id",
        "position",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.md5("decoded") == F.col("digest")).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a default Arrow batch size limit.

    Each task holds several off-heap copies of a batch, which Spark's memory manager does not track.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def _drop_original_near_duplicates(docs: DataFrame, raw_docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by the near-duplicate clusters of ``raw_docs``, keeping the lowest id still in ``docs``."""
    duplicates = stage_narrow(
        near_dedup.cluster_near_duplicates(raw_docs).where("NOT kept"),
        "delivered-copies",
    )
    members = duplicates.select(
        "class_id", F.explode(F.array("doc_id", "class_id")).alias("doc_id")
    ).distinct()
    remaining = stage_narrow(
        members.join(docs.select("doc_id"), "doc_id", "left_semi"), "present-copies"
    )
    min_ids = remaining.groupBy("class_id").agg(F.min("doc_id").alias("doc_id"))
    return anti_join_ids(
        docs,
        "doc_id",
        stage_narrow(remaining.join(min_ids, "doc_id", "left_anti"), "remnants"),
    )


def _alias_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Give columns outside ``input_cols`` positional aliases so that operator outputs cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in input_cols else f"carried_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    aliases = [f"carried_{index}" for index in range(len(docs.columns))]
    names = [
        alias if alias in df.columns else name
        for alias, name in zip(aliases, docs.columns)
    ]
    return df.select(*names).toDF(*docs.columns)
