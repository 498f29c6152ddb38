"""Test data builders and stub models."""

import json
import time
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clausemill.models.generators import ClauseLineGenerator
from clausemill.models.hashing import HashingEncoder
from clausemill.operators.contracts import Contracts
from clausemill.operators.questions import get_clause_paragraphs
from clausemill.sources.schemas import TABLES
from clausemill.sources.store import StoredTable

LAW_QUESTION = "Find the Governing Law clause"


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    fields = StructType.fromDDL(TABLES.get(schema, schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row)) for row in rows], to_arrow_schema(fields)
    )


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(rows, schema), StructType.fromDDL(TABLES.get(schema, schema))
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def article(
    article_id: int,
    title: str | None,
    context: str | None,
    *qas: dict,
    corpus: str = "train",
) -> tuple:
    return (
        article_id,
        corpus,
        None,
        datetime(2025, 1, 1),
        title,
        [{"context": context, "qas": list(qas)}],
    )


def qa(question: str = LAW_QUESTION, text: str | None = None, start: int = 0) -> dict:
    return {
        "question": question,
        "answers": [] if text is None else [{"text": text, "answer_start": start}],
    }


def read_stored_tuples(spark: SparkSession, path: str, *columns: str) -> list[tuple]:
    return collect_tuples(StoredTable(spark, path).read(), *columns)


def corpus_file(title: str, context: str) -> str:
    return json.dumps(
        {"data": [{"title": title, "paragraphs": [{"context": context, "qas": []}]}]}
    )


def asked(spark: SparkSession, *contexts: str) -> DataFrame:
    rows = [
        article(article_id, "t", context, qa(text="Ohio"))
        for article_id, context in enumerate(contexts)
    ]
    return get_clause_paragraphs(make_df(spark, rows, "articles"))


def labelled(spark: SparkSession, **texts: str) -> Contracts:
    rows = [("train", name, "Supply Agreement", text) for name, text in texts.items()]
    return Contracts(
        make_df(
            spark,
            rows,
            "corpus string, filename string, contract_type string, text string",
        )
    )


class FailingEncoder(HashingEncoder):
    """Encoder that raises if a text contains any of the ``failing`` substrings."""

    def __init__(self, *failing: str):
        super().__init__()
        self.failing = failing

    def encode(self, texts):
        if any(substring in text for text in texts for substring in self.failing):
            raise MemoryError("made up for the test")
        return super().encode(texts)


class FixedGenerator:
    """Generator that returns a fixed reply, which is also its name."""

    def __init__(self, answer: str):
        self.name = answer

    def reply(self, messages, temperature, max_tokens):
        return self.name


class RefusingGenerator:
    name = "refusing"

    def reply(self, messages, temperature, max_tokens):
        raise ConnectionError("made up for the test")


class FixedSpanModel:
    """Span model that always predicts ``position``, or raises when called if it is None."""

    def __init__(self, name: str, position: int | None):
        self.name, self.position = name, position

    def logits(self, input_ids, attention_mask):
        scores = -abs(attention_mask.cumsum(axis=1) - 1 - self.position)
        return scores, scores


class RecordingGenerator(ClauseLineGenerator):
    """Generator that records each call as a file in ``folder`` and raises on messages containing ``failing``."""

    def __init__(self, folder: Path, failing: str | None = None, seconds: float = 0.0):
        folder.mkdir()
        self.folder = folder
        self.failing = failing
        self.seconds = seconds

    def reply(self, messages, temperature, max_tokens):
        assert [message["role"] for message in messages] == ["system", "user"]
        assert (temperature, max_tokens) == (0, 500)
        start_time = time.time()
        time.sleep(self.seconds)
        (self.folder / f"{start_time}_{time.time()}_{uuid.uuid4().hex}").write_text(
            messages[1]["content"]
        )
        if self.failing is not None and self.failing in messages[1]["content"]:
            raise TimeoutError("made up for the test")
        return super().reply(messages, temperature, max_tokens)

    def messages(self) -> list[str]:
        return sorted(file.read_text() for file in self.folder.iterdir())

    def most_at_once(self) -> int:
        intervals = [
            tuple(map(float, file.name.split("_")[:2]))
            for file in self.folder.iterdir()
        ]
        return max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
