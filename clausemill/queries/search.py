"""Queries that chunk, embed, index and search contracts, and answer questions from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausemill.functions.prompts import (
    build_answer_request,
    flatten_request,
    format_question_message,
)
from clausemill.functions.text import preview
from clausemill.functions.vectors import is_searchable
from clausemill.models.generators import SourceListGenerator
from clausemill.models.hashing import HashingEncoder
from clausemill.operators import precedents, search
from clausemill.operators.chunks import chunk_contracts
from clausemill.operators.contracts import IS_TRAINING
from clausemill.operators.inference import embed_text_with_count
from clausemill.operators.questions import PARAGRAPH_KEY, flatten_paragraphs
from clausemill.operators.terms import Bags, Vocabulary
from clausemill.plans import answer, index, relevance
from clausemill.plans.answer import HIT_PREVIEW_CHARS
from clausemill.queries.guards import in_small_batches
from clausemill.queries.inputs import Inputs
from clausemill.runtime import new_scratch_path, run_concurrently
from clausemill.sources.collection import open_collection

SAMPLE_QUESTION = "Which contracts have governing law clauses mentioning Delaware?"


def chunk_words(spark: SparkSession, folder: str) -> DataFrame:
    """Split each contract into overlapping 500-word chunks with stable IDs."""
    chunks = chunk_contracts(Inputs(spark, folder).contracts())
    return chunks.select(
        "corpus", "chunk_id", "filename", "word_offset", "n_words", "text"
    )


@in_small_batches
def embed_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each paragraph's L2-normalized embedding and in-vocabulary word count."""
    inputs = Inputs(spark, folder)
    paragraphs = flatten_paragraphs(inputs.spread("articles")).where(
        "context IS NOT NULL"
    )
    encoded = paragraphs.withColumn(
        "encoded", embed_text_with_count("context", inputs.encoder())
    )
    return encoded.select(*PARAGRAPH_KEY, "encoded.*")


@in_small_batches
def build_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build a new collection from the chunks of the labelled training contracts."""
    inputs = Inputs(spark, folder)
    contracts, encoder = run_concurrently(spark, inputs.training, inputs.encoder)
    return index.build_index(contracts, encoder, new_scratch_path(spark, "collections"))


@in_small_batches
def append_index(spark: SparkSession, folder: str) -> DataFrame:
    """Append missing chunks to the stored collection and return all chunks, flagging new ones as ``added``."""
    inputs = Inputs(spark, folder)
    contracts, encoder, collections_dir = run_concurrently(
        spark, inputs.training, inputs.encoder, inputs.collection_folder
    )
    collection = open_collection(spark, collections_dir)
    existing_ids = collection.read().select("chunk_id", F.lit(True).alias("known"))
    index.add_contracts(contracts, encoder, collection)
    joined = collection.read().join(existing_ids, "chunk_id", "left")
    return joined.selectExpr(
        *index.CHUNK_COLUMNS, "array_size(embedding) AS dims", "known IS NULL AS added"
    )


@in_small_batches
def refresh_index(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the stored collection with the corpus and return the action taken for each chunk."""
    inputs = Inputs(spark, folder)
    contracts, encoder, collections_dir = run_concurrently(
        spark, inputs.training, inputs.encoder, inputs.collection_folder
    )
    return index.refresh_index(contracts, encoder, collections_dir)


@in_small_batches
def reembed_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Re-embed the collection with the hashing encoder and flag which chunks are searchable before and after."""
    inputs = Inputs(spark, folder)
    collections_dir = inputs.collection_folder(inputs.encoder())
    searchable = is_searchable("embedding")
    before = (
        open_collection(spark, collections_dir)
        .read()
        .select("chunk_id", searchable.alias("was_searchable"))
    )
    after = index.reembed_collection(spark, HashingEncoder(), collections_dir)
    return after.join(before, "chunk_id").withColumn("searchable", searchable)


def open_index(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stored collection by contract type, including the number of searchable chunks."""
    collection = open_collection(spark, Inputs(spark, folder).collection_folder())
    return search.describe_collection(collection.read())


def cluster_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the stored chunks into 16 cells by embedding and return each chunk's distance to its centroid."""
    clustered = index.cluster_collection(
        Inputs(spark, folder).read("stored_chunks"), new_scratch_path(spark, "clusters")
    )
    return clustered.select("chunk_id", "cell", "distance")


def similar_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find three similar passages from other contracts as precedents for each stored chunk."""
    return precedents.find_similar_passages(Inputs(spark, folder).read("stored_chunks"))


def knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest stored chunks for each question, using exact k-NN search."""
    return _search(Inputs(spark, folder))


def search_top_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The three stored chunks nearest to a question about governing law."""
    inputs = Inputs(spark, folder)
    return answer.search_text(
        index.SMOKE_TEST_QUESTION,
        inputs.read("stored_chunks"),
        inputs.encoder(),
        index.SMOKE_TEST_TOP_K,
    )


def filtered_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five nearest stored chunks of the requested contract type for each question."""
    return _search(Inputs(spark, folder), within_type=True).drop("text")


def search_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five distinct contracts per question, each with its best-matching passage."""
    hits = _with_preview(_search(Inputs(spark, folder), one_per_contract=True))
    return hits.select(
        "query_id", "rank", "filename", "chunk_id", "preview", "distance"
    )


def approximate_search(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save an ANN index, then retrieve five chunks per question by probing only the nearest cells."""
    inputs = Inputs(spark, folder)
    index_path = new_scratch_path(spark, "index")
    index.build_approximate_index(inputs.read("stored_chunks"), index_path)
    return index.search_approximate_index(
        spark, index_path, inputs.read("search_questions"), inputs.encoder()
    )


def keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five training contracts per question by keyword score. Useful for finding rare names."""
    inputs = Inputs(spark, folder)
    bags = Bags.of(inputs.training()).materialized()
    return search.keyword_search(
        inputs.read("search_questions"), bags, Vocabulary.fit(bags)
    )


def rag_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each question's retrieved chunk IDs and the cited excerpts that form the generator's context."""
    inputs = Inputs(spark, folder)
    return search.with_retrieved_context(
        inputs.read("search_questions"), _search(inputs)
    )


def rag_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the chat request for each question, including its retrieved excerpts."""
    request = build_answer_request(
        format_question_message(F.col("question"), F.col("context"))
    )
    return rag_context(spark, folder).select("query_id", *flatten_request(request))


def rag_answer(spark: SparkSession, folder: str) -> DataFrame:
    """Generate an answer to each question and return it with the retrieved context."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "answers")
    collections_dir, encoder = run_concurrently(
        spark, inputs.collection_folder, inputs.encoder
    )
    questions = inputs.read("search_questions")
    answers = answer.answer_questions(
        questions, collections_dir, encoder, SourceListGenerator(), output
    )
    return answers.select(
        "query_id", "question", F.size("chunk_ids").alias("hits"), "context", "answer"
    )


def ask_question(
    spark: SparkSession, folder: str, question: str = SAMPLE_QUESTION
) -> DataFrame:
    """Answer a single question from the stored collection and include the source passages."""
    inputs = Inputs(spark, folder)
    encoder = inputs.encoder()
    return answer.ask(
        spark,
        question,
        inputs.collection_folder(encoder),
        encoder,
        SourceListGenerator(),
    )


@in_small_batches
def index_and_search(spark: SparkSession, folder: str) -> DataFrame:
    """Run search end to end: build a collection from the corpus and query it with each question."""
    inputs = Inputs(spark, folder)
    contracts, encoder = run_concurrently(spark, inputs.training, inputs.encoder)
    collection = open_collection(
        spark, new_scratch_path(spark, "collections"), create=True
    )
    index.add_contracts(contracts, encoder, collection)
    hits = _with_preview(
        search.search_chunks(
            inputs.read("search_questions"), collection.read(), encoder
        )
    )
    return hits.select(
        "query_id",
        "rank",
        "chunk_id",
        "filename",
        "contract_type",
        "preview",
        "distance",
    )


@in_small_batches
def retrieval_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-clause recall and MRR for retrieving the annotated passage from the chunks of its source text."""
    inputs = Inputs(spark, folder)
    return search.compute_retrieval_recall(inputs.asked(), inputs.encoder())


@in_small_batches
def evaluate_search(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often keyword and vector search retrieve training contracts containing the requested clause."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "relevance")
    articles = inputs.read("articles").where(IS_TRAINING)
    questions = inputs.read("search_questions")
    categories = (inputs.contract_types(), inputs.clause_types())
    tasks = inputs.tasks("articles")
    return relevance.evaluate_search(
        articles, questions, inputs.encoder(), output, *categories, tasks=tasks
    )


@in_small_batches
def search_documents_hashed(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieve five ``documents`` passages per ``benchmark`` text, using feature hashing instead of a model."""
    inputs = Inputs(spark, folder)
    questions = inputs.read("benchmark").selectExpr(
        "item_id AS query_id", "text AS question"
    )
    hits = search.search_documents(
        questions, inputs.spread("documents"), HashingEncoder()
    )
    return hits.withColumnRenamed("query_id", "item_id")


def _search(inputs: Inputs, **options: bool) -> DataFrame:
    questions = inputs.read("search_questions")
    chunks = inputs.read("stored_chunks")
    return search.search_chunks(questions, chunks, inputs.encoder(), **options)


def _with_preview(hits: DataFrame) -> DataFrame:
    return hits.withColumn("preview", preview("text", HIT_PREVIEW_CHARS))
