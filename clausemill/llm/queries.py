"""Queries that apply the operators to whole tables. Each takes a Spark session and the folder holding the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausemill.llm import (
    bpe,
    embedding_dedup,
    language,
    line_dedup,
    mixing,
    near_dedup,
    reputation,
    sharding,
    substring_dedup,
    top_k,
    url_filter,
)
from clausemill.sources.tables import Tables

MIX_SETTINGS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}
SHARDS = 40
URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)
_ID_COLUMNS = {"documents": "doc_id", "embeddings": "vec_id"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of a table, repartitioning by id only if the scan would leave cores idle."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    n_partitions = Tables(spark, folder).tasks(name)
    return df.repartition(n_partitions, _ID_COLUMNS[name]) if n_partitions else df


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"), **MIX_SETTINGS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        bpe.load_vocabulary(),
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        bpe.ids_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def dedup_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and connected component within its label, at a cosine threshold of 0.98."""
    return embedding_dedup.embedding_components(read_table(spark, folder, "embeddings"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, using a model trained without the 25% flagged as ``held_out``."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.fit_language_model(documents.where(~F.col("held_out")))
    return language.identify_languages(documents.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 other vectors by quantized inner product for each vector whose id is a multiple of 100."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", top_k.quantize("embedding", 1024).alias("terms")
    )
    queries = vectors.where(F.col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k.search_top_k(queries, vectors, exclude_own_id=True)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size, and add a checksum of its text."""
    documents = read_table(spark, folder, "documents")
    checksummed = documents.withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")))
    )
    return sharding.assign_shards(checksummed, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def dedup_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_dedup.cluster_near_duplicates(read_table(spark, folder, "documents"))


def dedup_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report what was removed."""
    cleaned = substring_dedup.drop_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.select("doc_id", "removed_words", "removed_spans", "text")


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that appear in an earlier document, and return line counts and a digest of the remaining text."""
    cleaned = line_dedup.drop_duplicate_lines(read_table(spark, folder, "documents"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every page's URL using five rules, falling back to the reputation of its host.

    The reputation model is fitted on pages whose id is in ``labels``. Low-quality or toxic pages count as bad.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    outcomes = pages.join(
        labels.selectExpr("doc_id AS page_id", "quality = 0 OR toxic = 1 AS bad"),
        "page_id",
    )
    model = reputation.fit_reputation(
        outcomes.withColumn("host", url_filter.extract_host("url"))
    )
    return url_filter.classify_urls(
        pages, model, [url_filter.Rule.parse(line) for line in URL_RULES]
    ).drop("url")
