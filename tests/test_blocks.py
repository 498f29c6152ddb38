from clausemill.operators import blocks


def pack(batch):
    return batch["id"].to_numpy()


def count_and_scale(factor, own_blocks):
    values = [value for block in own_blocks for value in block]
    return len(values), factor * sum(values)


def test_evicted_blocks_are_recomputed(spark):
    with blocks.Blocks(
        spark.range(100).repartition(4, "id"), pack, rows_per_block=7
    ) as cached:
        assert cached.total(count_and_scale, 1) == [100, 4_950]
        block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
        first_block_id = spark._jvm.org.apache.spark.storage.RDDBlockId(
            cached._blocks.id(), 0
        )
        assert block_manager.getStatus(first_block_id).isDefined()
        block_manager.removeRdd(cached._blocks.id())
        assert not block_manager.getStatus(first_block_id).isDefined()
        assert cached.total(count_and_scale, 2) == [100, 9_900]


def test_multilevel_tree_aggregation_handles_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_BYTES_PER_REDUCER", 1)
    with blocks.Blocks(spark.range(0, 5, 1, 9), pack, rows_per_block=7) as cached:
        assert cached.total(count_and_scale, 1) == [5, 10]
