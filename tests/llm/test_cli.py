import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from clausemill.llm.cli import main
from tests.llm.builders import table, words


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, **options) -> Path:
        options["output"] = tmp_path / command
        main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return options["output"]

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    def write_input(rows: list[tuple], schema: str) -> str:
        table(spark, rows, schema).write.parquet(str(tmp_path / "input"))
        return str(tmp_path / "input")

    return write_input


def read(path: Path, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(path, columns=list(columns)).to_pylist()
    ]


def test_document_commands_can_be_chained(run, stored):
    bodies = [" ".join(words(120, n)) for n in range(6)]
    passage = " ".join(words(60, 6))
    texts = [
        f"{bodies[0]}\nAccept cookies",
        f"{bodies[1]}\nAccept cookies",
        f"{bodies[2]} {passage}",
        f"{passage} {bodies[3]}",
    ]
    texts += [bodies[4], bodies[5], f"Now: {bodies[5]}"]
    rows = [(n, text, "xx", "ab"[n % 2]) for n, text in enumerate(texts)]
    documents = stored(rows, "doc_id long, text string, lang string, source string")
    for command in (
        "identify-languages",
        "dedup-lines",
        "dedup-documents",
        "dedup-passages",
    ):
        documents = run(command, documents=documents)
    cleaned = list(
        enumerate(
            [texts[0], bodies[1], texts[2], f" {bodies[3]}", bodies[4], bodies[5]]
        )
    )
    assert sorted(read(documents, "doc_id", "text")) == cleaned and set(
        read(documents, "lang_pred")
    ) == {("xx",)}
    assert set(read(run("shard", documents=documents, shards=2), "shard")) == {
        (0,),
        (1,),
    }

    mixed = run(
        "mix", documents=documents, weights="a=3,b=1", budget_share=2, max_epochs=2
    )
    assert read(mixed, "position") == [(position,) for position in range(12)]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = run(
        "decode",
        tokens=run("encode", documents=mixed, vocabulary=vocabulary),
        vocabulary=vocabulary,
    )
    assert sorted(read(decoded, "doc_id", "text")) == sorted(2 * cleaned)


def test_embedding_dedup_and_search_commands(run, stored):
    rows = [
        (n, n, vector, 0)
        for n, vector in enumerate([[1.0, 0.0], [2.0, 0.1], [0.0, 1.0]])
    ]
    vectors = stored(
        rows, "vec_id long, query_id long, embedding array<float>, label int"
    )
    components = run("dedup-embeddings", embeddings=vectors)
    assert sorted(read(components, "vec_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]
    hits = run("search", queries=vectors, embeddings=vectors, hits=1)
    assert sorted(read(hits, "query_id", "vec_id")) == [(0, 1), (1, 1), (2, 2)]


def test_formats_chats_and_does_not_overwrite_output(run, stored):
    # These turns are synthetic test data.
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")]
    turns = stored(rows, "conv_id long, turn int, role string, text string")
    formatted = run("format-chats", turns=turns)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("format-chats", turns=turns)
    assert read(formatted, "text") == [
        ("<turn>user<say>Hi</turn>\n<turn>assistant<say>Yes</turn>\n",)
    ]
