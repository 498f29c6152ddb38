import pyarrow as pa
import pytest

from clausemill.llm.arrays import iter_with_system_allocator


def test_uses_system_allocator_and_restores_default_on_failure():
    def task():
        yield pa.record_batch({"allocator": [pa.default_memory_pool().backend_name]})
        raise MemoryError("made up for the test")

    default_backend = pa.default_memory_pool().backend_name
    results = iter_with_system_allocator(task())
    assert next(results)["allocator"].to_pylist() == ["system"]
    with pytest.raises(MemoryError):
        next(results)
    assert pa.default_memory_pool().backend_name == default_backend
