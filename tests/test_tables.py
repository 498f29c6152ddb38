"""Test input table discovery, repartitioning across cores and streaming replay."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clausemill.runtime import new_scratch_path
from clausemill.sources.tables import Tables
from clausemill.streaming.replay import replay
from clausemill.taxonomy import CLAUSE_TYPES


def test_scan_is_repartitioned_only_when_cores_would_be_idle(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    rng = np.random.default_rng(0)
    texts = [rng.bytes(1 << 20).hex() for _ in range(3 * cores)]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    tables = Tables(spark, tmp_path)
    for row_group_size, expected_tasks in ((len(texts), cores), (1, None)):
        pq.write_table(
            documents,
            tmp_path / "documents.parquet",
            row_group_size,
            compression="none",
        )
        assert tables.tasks("documents") == expected_tasks


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    documents = spark.range(0, 70, 1, 7).selectExpr("id AS doc_id", "'text' AS text")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    batch_sizes = []
    writer = replay(Tables(spark, tmp_path), "documents").writeStream.trigger(
        availableNow=True
    )
    stream = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    ).start(checkpointLocation=f"{tmp_path}/at")
    stream.awaitTermination()
    assert batch_sizes == [20, 20, 20, 10]


def test_missing_categories_use_defaults_and_missing_tables_raise(spark, tmp_path):
    assert Tables(spark, tmp_path).clause_types() == list(CLAUSE_TYPES)
    with pytest.raises(FileNotFoundError, match="articles"):
        Tables(spark, tmp_path).read("articles")


def test_cluster_requires_shared_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "work")
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert new_scratch_path(configured_session, "work").startswith(
        "hdfs:///shared/"
    ) and checkpoint_dirs == ["hdfs:///shared"]
