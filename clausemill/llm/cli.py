"""Prepare training data: ``python -m clausemill.llm COMMAND --help`` lists a command's options.

Each command reads Parquet and writes Parquet to a new directory, so commands can be chained into a pipeline.
"""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from clausemill.commands import build_command_parser, run_command
from clausemill.llm import (
    bpe,
    chat,
    embedding_dedup,
    language,
    line_dedup,
    mixing,
    near_dedup,
    prefix_trie,
    repair,
    reputation,
    sharding,
    substring_dedup,
    top_k,
    url_filter,
)
from clausemill.runtime import stage

OPTION_HELP = {
    "documents": "Parquet table with doc_id and text",
    "labelled": "Parquet table with doc_id, text and lang to learn from; without it, the documents themselves",
    "embeddings": "Parquet table with vec_id and embedding",
    "queries": "Parquet table with query_id and embedding",
    "tokens": "Parquet table with token_ids",
    "turns": "Parquet table with conv_id, turn, role and text",
    "pages": "Parquet table with page_id and url",
    "outcomes": "Parquet table with url and bad, true or false, for the pages that were reviewed",
    "rules": "text file with lines such as 'block example.com/ads/' and 'allow example.org'",
    "cautious": "block every host that is not known to be good, instead of those known to be bad",
    "output": "folder for the result, which must not exist yet",
    "vocabulary": "JSON file of a byte-level BPE tokenizer",
    "weights": "SOURCE=WEIGHT pairs with commas between them; other sources are left out",
    "budget_share": "size of the mix, as a multiple of the words of all documents",
    "max_epochs": "most draws of one document",
    "edited_share": "share of replaced words that a copy may have; sets the threshold and the bands to suit",
    "scale": "components are multiplied by this and rounded down",
}


def source_weights(text: str) -> dict[str, float]:
    """Parse a string such as ``web=6,books=3`` into a mapping from source to weight."""
    return {
        source: float(weight)
        for source, weight in (pair.rsplit("=", 1) for pair in text.split(","))
    }


def vocabulary_file(path: str) -> bpe.Vocabulary:
    return bpe.load_vocabulary(Path(path).name, str(Path(path).parent))


def rules_file(path: str) -> list[url_filter.Rule]:
    return [
        url_filter.Rule.parse(line)
        for line in Path(path).read_text().splitlines()
        if line.strip()
    ]


def filter_urls(
    spark: SparkSession,
    pages: str,
    outcomes: str,
    output: str,
    rules: rules_file = None,
    max_bad_rate: float = 0.5,
    cautious: bool = False,
) -> None:
    """Filter pages by URL rules and host reputation."""
    model = reputation.fit_reputation(
        spark.read.parquet(outcomes).withColumn("host", url_filter.extract_host("url"))
    )
    classified = url_filter.classify_urls(
        spark.read.parquet(pages), model, rules or (), max_bad_rate, cautious=cautious
    )
    classified.where(classified["verdict"] == url_filter.ALLOW).write.parquet(output)


def identify_languages(
    spark: SparkSession, documents: str, output: str, labelled: str = None
) -> None:
    """Add each document's language, the fraction of words in that language, and per-language spans."""
    model = language.fit_language_model(spark.read.parquet(labelled or documents))
    language.identify_languages(spark.read.parquet(documents), model).write.parquet(
        output
    )


def dedup_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    min_documents: int = 2,
    min_chars: int = 10,
) -> None:
    """Deduplicate lines across documents, keeping each in the first document that contains it."""
    line_dedup.drop_duplicate_lines(
        spark.read.parquet(documents), min_documents, min_chars
    ).write.parquet(output)


def dedup_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    threshold: float = 0.8,
    bands: int = 32,
    band_rows: int = 6,
    edited_share: float = None,
) -> None:
    """Keep one document per near-duplicate cluster. A lower threshold needs more bands or fewer rows per band."""
    explicit_config = near_dedup.Likeness(threshold, bands=bands, band_rows=band_rows)
    lsh_config = (
        explicit_config
        if edited_share is None
        else near_dedup.Likeness.for_edits(edited_share)
    )
    near_dedup.drop_near_duplicates(
        spark.read.parquet(documents), lsh_config
    ).write.parquet(output)


def dedup_passages(
    spark: SparkSession, documents: str, output: str, min_words: int = 50
) -> None:
    """Deduplicate passages across documents, keeping each in the first document that contains it."""
    substring_dedup.drop_repeated_passages(
        spark.read.parquet(documents), min_words
    ).write.parquet(output)


def dedup_embeddings(
    spark: SparkSession, embeddings: str, output: str, threshold: float = 0.98
) -> None:
    """Cluster each label's vectors by cosine similarity and mark one per cluster as kept."""
    embedding_dedup.embedding_components(
        spark.read.parquet(embeddings), threshold
    ).write.parquet(output)


def search(
    spark: SparkSession,
    queries: str,
    embeddings: str,
    output: str,
    hits: int = 10,
    scale: int = 1024,
) -> None:
    """Find the top-k vectors by inner product for each query."""
    terms = top_k.quantize("embedding", scale)
    query_vectors, corpus_vectors = (
        spark.read.parquet(path).withColumn("terms", terms)
        for path in (queries, embeddings)
    )
    top_k.search_top_k(query_vectors, corpus_vectors, hits).write.parquet(output)


def mix(
    spark: SparkSession,
    documents: str,
    output: str,
    weights: source_weights,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> None:
    """Sample documents by source weight and write them to files whose names sort in training order."""
    mixed = mixing.mix_sources(
        spark.read.parquet(documents), weights, budget_share, max_epochs, seed=seed
    )
    stage(mixing.mixed_stream(mixed), "mixed-stream").orderBy("position").write.parquet(
        output
    )


def encode(
    spark: SparkSession, documents: str, output: str, vocabulary: vocabulary_file
) -> None:
    """Encode each text as token ids."""
    bpe.encode_texts(spark.read.parquet(documents), vocabulary).write.parquet(output)


def decode(
    spark: SparkSession, tokens: str, output: str, vocabulary: vocabulary_file
) -> None:
    """Decode token ids back to text."""
    bpe.decode_tokens(spark.read.parquet(tokens), vocabulary).write.parquet(output)


def repair_chats(spark: SparkSession, turns: str, output: str) -> None:
    """Apply minimum-cost edits so that user and assistant turns alternate, and write each turn with its edit."""
    repair.explode_repaired_turns(
        repair.repair_conversations(spark.read.parquet(turns))
    ).write.parquet(output)


def share_prefixes(spark: SparkSession, turns: str, output: str) -> None:
    """Write the prefix trie of conversation turns, with the savings from sharing each subtree."""
    prefix_trie.build_prefix_trie(spark.read.parquet(turns)).nodes().write.parquet(
        output
    )


def format_chats(spark: SparkSession, turns: str, output: str) -> None:
    """Format conversations as training texts, with a loss mask over the assistant turns."""
    chat.format_chats(spark.read.parquet(turns)).write.parquet(output)


def shard(spark: SparkSession, documents: str, output: str, shards: int) -> None:
    """Shuffle documents into shards of roughly equal byte size, keeping identical texts in the same shard."""
    sharding.write_shards(
        sharding.assign_shards(spark.read.parquet(documents), shards), output
    )


COMMANDS = [
    filter_urls,
    identify_languages,
    dedup_lines,
    dedup_documents,
    dedup_passages,
    dedup_embeddings,
    search,
    mix,
    encode,
    decode,
    repair_chats,
    share_prefixes,
    format_chats,
    shard,
]


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        build_command_parser("clausemill.llm", __doc__, COMMANDS, OPTION_HELP), argv
    )
