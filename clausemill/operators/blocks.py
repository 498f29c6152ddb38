"""Repeated aggregation over a cached DataFrame, for iterative algorithms such as gradient descent and k-means."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from clausemill.functions.batches import iter_with_memory_release, slices

_MAX_FAN_IN = 32
_BYTES_PER_BLOCK = 8 << 20
_BYTES_PER_REDUCER = 256 << 20
_BYTES_TO_DRIVER = 1 << 20


class Blocks:
    """A DataFrame packed once into NumPy blocks and cached on the executors. Use it as a context manager.

    Each pass broadcasts the current model and tree-aggregates one model-sized result per task, as
    MLlib's solvers do. It uses an RDD because DataFrames have no tree aggregation. The cache keeps its
    lineage, so blocks are recomputed if an executor is lost.
    """

    def __init__(
        self,
        rows: DataFrame,
        pack_fn: Callable[[pa.RecordBatch], Any],
        rows_per_block: int,
    ):
        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_with_memory_release(batches):
                for (batch_slice,) in slices([batch], rows_per_block, _BYTES_PER_BLOCK):
                    yield pa.record_batch(
                        {"block": [pickle.dumps(pack_fn(batch_slice))]}
                    )

        packed_rdd = rows.mapInArrow(pack_blocks, "block binary").rdd
        self._blocks = packed_rdd.map(lambda row: pickle.loads(row.block)).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *error) -> None:
        self._blocks.unpersist()

    def total(
        self,
        map_fn: Callable[[Any, Iterable], Sequence],
        model: Any,
        finish_fn: Callable[[Any, Sequence], Sequence] | None = None,
    ) -> list:
        """Apply ``map_fn(model, blocks)`` to each partition and return the element-wise sum of the results.

        Unless the partial results are small, the executors sum them, so the driver receives only one.
        With ``finish_fn``, the executors always compute the sum and return ``finish_fn(model, sum)`` instead.
        """
        # Each partial result is about the size of the model, so larger models need a smaller fan-in.
        model_bytes = len(pickle.dumps(model))
        tasks = self._blocks.getNumPartitions()
        fan_in = min(max(_BYTES_PER_REDUCER // model_bytes, 2), _MAX_FAN_IN)
        max_driver_results = (
            1 if finish_fn else min(max(_BYTES_TO_DRIVER // model_bytes, 1), fan_in)
        )
        bc_model = self._blocks.context.broadcast(model)
        try:
            results = self._blocks.mapPartitionsWithIndex(
                lambda idx, blocks: [(idx, map_fn(bc_model.value, blocks))]
            )
            while tasks > max_driver_results:
                tasks = math.ceil(tasks / fan_in)
                results = _sum_into_partitions(results, tasks)
            if finish_fn:
                results = results.mapValues(
                    lambda total: finish_fn(bc_model.value, total)
                )
            total = _sum_in_order(results.collect())
            results.cleanShuffleDependencies()
            return list(total)
        finally:
            bc_model.destroy()


def _sum_into_partitions(results: RDD, tasks: int) -> RDD:
    return results.partitionBy(tasks, int).mapPartitionsWithIndex(
        lambda idx, pairs: [(idx, _sum_in_order(pairs))]
    )


def _sum_in_order(results: Iterable[tuple[int, Sequence]]) -> Sequence:
    """Sum partial results in partition order, so that floating-point rounding does not depend on arrival order."""
    ordered = (result for _, result in sorted(results, key=lambda pair: pair[0]))
    return reduce(lambda left, right: [a + b for a, b in zip(left, right)], ordered)
