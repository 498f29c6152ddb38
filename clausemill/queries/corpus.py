"""Queries on the corpus: deliveries, contracts, annotations and clause reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausemill.operators import clauses, contracts, profile, questions
from clausemill.operators.contracts import CONTRACT_KEY, IS_TRAINING
from clausemill.operators.questions import PARAGRAPH_KEY, QUESTION_KEY
from clausemill.plans import corpus as jobs
from clausemill.plans import export
from clausemill.queries.inputs import Inputs
from clausemill.runtime import new_scratch_path


def validate_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """Mark each delivered file as ``ok``, ``unreadable`` or ``bad_layout``, and quarantine the invalid ones."""
    deliveries = Inputs(spark, folder).spread("corpus_files")
    validated = jobs.validate_deliveries(
        deliveries, new_scratch_path(spark, "validation")
    )
    return validated.select(
        "source_file", "status", F.array_size("articles").alias("n_articles")
    )


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read the articles from all valid JSON files, with each article's source file and position."""
    files, _ = Inputs(spark, folder).delivery_folder()
    return jobs.convert_corpus(spark, files, new_scratch_path(spark, "corpus"))


def import_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Import the articles from all valid JSON files, assigning IDs in corpus order for downstream jobs."""
    files, _ = Inputs(spark, folder).delivery_folder()
    return jobs.import_articles(spark, files, new_scratch_path(spark, "corpus")).drop(
        "filer_id", "received_at"
    )


def load_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the assembled, labelled contracts from all valid JSON files."""
    inputs = Inputs(spark, folder)
    files, _ = inputs.delivery_folder()
    return jobs.load_contracts(
        spark,
        files,
        new_scratch_path(spark, "contracts"),
        contract_types=inputs.contract_types(),
    )


def load_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load each valid JSON file as a separate corpus, and flag which contracts are retained."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "contracts")
    files, _ = inputs.delivery_folder(by_corpus=False)
    return jobs.load_named_files(
        spark, files, output, contract_types=inputs.contract_types()
    )


def merge_corpus_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all deliveries into the contract table, and return it with each row's merge outcome."""
    inputs = Inputs(spark, folder)
    output = new_scratch_path(spark, "contracts")
    jobs.init_contract_table(inputs.read("articles"), output)
    return jobs.merge_deliveries(inputs.spread("corpus_files"), output)


def export_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Export articles that have a title to JSON files of 500 articles each, and read back the valid files."""
    return export.export_corpus(
        Inputs(spark, folder).spread("articles"), new_scratch_path(spark, "export")
    )


def flatten_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per paragraph, with its length and whether it fits in a single extraction request."""
    return questions.flatten_paragraphs(Inputs(spark, folder).read("articles")).select(
        *PARAGRAPH_KEY,
        "title",
        "context",
        F.length("context").alias("n_chars"),
        questions.fits_context_limit().eqNullSafe(True).alias("short_enough"),
    )


def flatten_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per annotated question, with its answers and the gold answer."""
    flattened = questions.flatten_questions(Inputs(spark, folder).read("articles"))
    return flattened.select(
        *QUESTION_KEY, "question", "is_impossible", "answers", "gold"
    )


def assemble_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each contract's articles into a single text, in corpus order."""
    return contracts.assemble_contracts(Inputs(spark, folder).read("articles"))


def label_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the contract type from each title, using both substring and whole-word matching."""
    inputs = Inputs(spark, folder)
    return contracts.label_titles(inputs.read("articles"), inputs.contract_types())


def labelled_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contracts whose title-derived type meets the minimum class size in their corpus."""
    assembled = contracts.assemble_contracts(
        _read_labelled_articles(Inputs(spark, folder)), by=["contract_type"]
    )
    return assembled.select(*CONTRACT_KEY, "text", "contract_type")


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count contracts per corpus and type, and flag the types that meet the minimum class size."""
    inputs = Inputs(spark, folder)
    return contracts.class_counts(inputs.read("articles"), inputs.contract_types())


def dataset_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records per corpus at each pipeline stage, and the contracts shared between corpora."""
    inputs = Inputs(spark, folder)
    return profile.compute_dataset_counts(
        inputs.read("articles"), inputs.contract_types(), inputs.clause_types()
    )


def tag_clause(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each distinct question text with the tracked clause it matches, if any."""
    inputs = Inputs(spark, folder)
    return questions.summarize_question_tags(
        inputs.read("articles"), inputs.clause_types()
    )


def qa_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the questions about tracked clauses, with their usable answer texts and offsets as parallel arrays."""
    examples = questions.explode_by_question(Inputs(spark, folder).asked())
    answer_exprs = (
        "answers.text AS answer_texts",
        "answers.answer_start AS answer_starts",
    )
    return examples.selectExpr(
        *QUESTION_KEY, "clause", "question", "context", *answer_exprs
    )


def evaluation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the questions, contexts and gold answers used to evaluate extractors."""
    pairs = questions.explode_by_question(Inputs(spark, folder).evaluated())
    return pairs.select(*QUESTION_KEY, "question", "context", "clause", "gold")


def first_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Take the first 20 training articles as a low-cost sample, and count the evaluation pairs in each."""
    inputs = Inputs(spark, folder)
    sample = questions.take_first_articles(inputs.read("articles").where(IS_TRAINING))
    pair_counts = questions.get_evaluation_paragraphs(
        sample, inputs.clause_types()
    ).withColumn("pairs", F.size("questions"))
    combined = sample.unionByName(pair_counts, allowMissingColumns=True)
    return combined.groupBy("article_id", "sample_pos", "title").agg(
        F.expr("coalesce(sum(pairs), 0) AS pairs")
    )


def audit_answer_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each annotated answer occurs at its recorded offset, and find the nearest matching offset."""
    return jobs.audit_annotations(
        Inputs(spark, folder).spread("articles"), new_scratch_path(spark, "audit")
    )


def clause_register(spark: SparkSession, folder: str) -> DataFrame:
    """Return the annotated presence and text of each tracked clause in each labelled contract."""
    inputs = Inputs(spark, folder)
    return clauses.build_clause_register(
        _read_labelled_articles(inputs), inputs.clause_types()
    )


def clause_coverage_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each clause's coverage per contract type, compared with its corpus-wide coverage."""
    return clauses.compute_clause_coverage(clause_register(spark, folder))


def filer_clause_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each filing company's wording of each clause, including its most recent wording."""
    inputs = Inputs(spark, folder)
    return clauses.build_filer_profiles(inputs.read("articles"), inputs.clause_types())


def _read_labelled_articles(inputs: Inputs) -> DataFrame:
    return contracts.get_labelled_articles(
        inputs.read("articles"), inputs.contract_types()
    )
