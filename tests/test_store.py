from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clausemill.models.hashing import HashingEncoder
from clausemill.models.words import WordVectors
from clausemill.sources import store
from clausemill.sources.collection import encoder_metadata, open_collection
from clausemill.sources.files import Folder
from clausemill.sources.store import StoredTable
from tests.builders import make_df, collect_tuples


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/a table é")


def pairs(spark, *rows):
    return make_df(spark, list(rows), "key int, value string").coalesce(1)


def test_replace_overwrites_rows_without_affecting_existing_readers(spark, table):
    old_snapshot = table.replace(pairs(spark, (1, "old")))
    table.replace(table.read().withColumn("value", F.lit("new")))
    assert (collect_tuples(old_snapshot), collect_tuples(table.read())) == (
        [(1, "old")],
        [(1, "new")],
    )
    assert collect_tuples(spark.read.parquet(*table.locations())) == [(1, "new")]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(pairs(spark, (1, "old")))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "int(id) AS key", "if(id = 3, raise_error('stop'), 'new') AS value"
    )
    for write in (table.replace, table.append, lambda df: table.merge(df, ["key"])):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
        assert collect_tuples(table.read()) == [(1, "old")]


def test_merge_upserts_and_deletes_rows_without_rewriting_files(spark, table):
    original_files = table.append(pairs(spark, (1, "a"))).inputFiles()
    table.append(pairs(spark, (2, "b"), (3, "c"), (4, "d")), notes={"batch": 1})
    table.merge(pairs(spark, (2, "B"), (5, "E")), ["key"])
    table.merge(pairs(spark), ["key"], outdated=pairs(spark, (3, "")))
    assert set(original_files) < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="Compact"):
        table.locations()
    assert collect_tuples(
        table.read(only=pairs(spark, (2, ""), (3, "")).select("key"))
    ) == [(2, "B")]
    assert (
        collect_tuples(table.read())
        == collect_tuples(table.compact())
        == [(1, "a"), (2, "B"), (4, "d"), (5, "E")]
    )
    assert (len(table.read().inputFiles()), table.notes()) == (1, {"batch": 1})


def test_merging_scattered_keys_writes_only_updated_rows(spark, table):
    table.replace(
        spark.range(0, 100_000, 1, 20).selectExpr("int(id) AS key", "'old' AS value")
    )
    table.merge(
        spark.range(0, 100_000, 1_000).selectExpr("int(id) AS key", "'new' AS value"),
        ["key"],
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(table.folder.path).glob("v*2-*/*.parquet")
        )
        == 100
    )
    assert collect_tuples(table.read().groupBy("value").count()) == [
        ("new", 100),
        ("old", 99_900),
    ]


def test_tiered_compaction_limits_segment_count_and_preserves_rows(
    spark, table, monkeypatch
):
    monkeypatch.setattr(store, "SEGMENTS_PER_TIER", 2)
    expected = {}
    for step in range(1, 13):
        upsert_key, delete_key = step * 3 % 7, step % 5
        outdated = (
            pairs(spark, (upsert_key, ""), (delete_key, "")) if step % 2 else None
        )
        table.merge(pairs(spark, (upsert_key, f"step {step}")), ["key"], outdated)
        expected = {
            key: value
            for key, value in expected.items()
            if outdated is None or key != delete_key
        }
        expected[upsert_key] = f"step {step}"
        assert collect_tuples(StoredTable(spark, table.folder.path).read()) == sorted(
            expected.items()
        )
        assert len(table._manifest()["segments"]) == step.bit_count()


def test_append_rejects_schema_mismatch(spark, table):
    table.append(pairs(spark, (1, "a")))
    with pytest.raises(ValueError, match="holds struct<key:int,value:string>"):
        table.append(spark.range(1))


def test_create_does_not_overwrite_existing_file(spark, output):
    Folder(spark, output).create("version", b"first")
    with pytest.raises(FileExistsError):
        Folder(spark, output).create("version", b"second")
    assert Path(output, "version").read_bytes() == b"first"


def test_open_collection_validates_existence_schema_and_encoder(spark, output):
    with pytest.raises(FileNotFoundError, match="no collection named 'contracts'"):
        open_collection(spark, output)
    stored_table = StoredTable(spark, f"{output}/contracts")
    chunks = make_df(spark, [], "stored_chunks")
    stored_table.replace(
        chunks.withColumn("embedding", F.col("embedding").cast("array<double>"))
    )
    with pytest.raises(ValueError, match="array<double>"):
        open_collection(spark, output)
    stored_table.replace(chunks, notes=encoder_metadata(HashingEncoder(8)))
    with pytest.raises(ValueError, match="built with the encoder"):
        open_collection(spark, output, encoder=HashingEncoder(16))


def test_open_collection_rejects_different_encoder_of_same_class_and_size(
    spark, output
):
    stored_table = StoredTable(spark, f"{output}/contracts")
    chunks = make_df(spark, [], "stored_chunks")
    stored_table.replace(
        chunks, notes=encoder_metadata(WordVectors(["a", "b"], [4, 5], np.eye(2)))
    )
    open_collection(
        spark, output, encoder=WordVectors(["b", "a"], [5, 4], np.eye(2)[::-1])
    )
    for other_encoder in (
        WordVectors(["a", "c"], [4, 5], np.eye(2)),
        WordVectors(["a", "b"], [4, 5], np.eye(2)[::-1]),
    ):
        with pytest.raises(ValueError, match="built with the encoder"):
            open_collection(spark, output, encoder=other_encoder)
