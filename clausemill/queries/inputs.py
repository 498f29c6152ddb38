"""Query inputs loaded from a folder of tables: contracts, questions and the built-in models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clausemill.models.interfaces import Encoder
from clausemill.models.words import LinearClassifier, WordTokenizer, WordVectors
from clausemill.operators.contracts import (
    Contracts,
    group_into_contracts,
    get_labelled_contracts,
)
from clausemill.operators.questions import (
    get_clause_paragraphs,
    get_evaluation_paragraphs,
)
from clausemill.plans.index import import_collection
from clausemill.runtime import new_scratch_path
from clausemill.sources.deliveries import write_deliveries
from clausemill.sources.tables import Tables


class Inputs(Tables):
    """Loads query inputs from a folder of tables, using the default parameters.

    The folder may contain the ``contracts`` table written by the loading jobs instead of ``articles``.
    """

    def contracts(self) -> Contracts:
        """Return all contracts, regardless of title."""
        if self._has_only_contracts():
            return Contracts(self.read("contracts"))
        return group_into_contracts(self.read("articles"), tasks=self.tasks("articles"))

    def labelled(self, corpus: str | None = None) -> Contracts:
        """Return the labelled contracts, optionally filtered by corpus."""
        if self._has_only_contracts():
            return (
                self.contracts()
                if corpus is None
                else self.contracts().where(F.col("corpus") == corpus)
            )
        articles = self.read("articles")
        filtered = (
            articles if corpus is None else articles.where(articles["corpus"] == corpus)
        )
        return get_labelled_contracts(
            filtered, self.contract_types(), tasks=self.tasks("articles")
        )

    def training(self) -> Contracts:
        return self.labelled("train")

    def asked(self) -> DataFrame:
        """Return the paragraphs with questions about tracked clauses."""
        return get_clause_paragraphs(self.spread("articles"), self.clause_types())

    def evaluated(self) -> DataFrame:
        """Return the clause paragraphs used to evaluate extractors."""
        return get_evaluation_paragraphs(self.spread("articles"), self.clause_types())

    def delivery_folder(self, by_corpus: bool = True) -> tuple[str, int]:
        """Unpack the ``corpus_files`` archive table into a new folder and return its path and file count."""
        folder = new_scratch_path(self.spark, "deliveries")
        return folder, write_deliveries(self.spread("corpus_files"), folder, by_corpus)

    def collection_folder(self, encoder: Encoder | None = None) -> str:
        """Import ``stored_chunks`` as the default collection in a new folder and return the folder's path."""
        folder = new_scratch_path(self.spark, "collections")
        import_collection(self.read("stored_chunks"), folder, encoder=encoder)
        return folder

    def tokenizer(self) -> WordTokenizer:
        return WordTokenizer.from_table(self.read("token_vocab"))

    def encoder(self) -> WordVectors:
        return WordVectors.from_table(self.read("token_vocab"))

    def classifier(self) -> tuple[WordTokenizer, LinearClassifier]:
        vectors = self.encoder()
        return vectors.tokenizer, LinearClassifier.from_table(
            self.read("head_weights"), vectors
        )

    def _has_only_contracts(self) -> bool:
        return self.has("contracts") and not self.has("articles")
