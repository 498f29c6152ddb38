"""Query decorators that handle insufficient training data and limit Python worker memory use on long texts."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from clausemill.operators.labels import InsufficientTrainingDataError
from clausemill.session import with_small_batches

Query = Callable[[SparkSession, str], DataFrame]


def empty_if_untrainable(schema: str) -> Callable[[Query], Query]:
    """Make a query return an empty DataFrame with ``schema`` when there is not enough training data."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, folder: str) -> DataFrame:
            try:
                return query(spark, folder)
            except InsufficientTrainingDataError:
                return spark.createDataFrame([], schema)

        return wrapper

    return decorator


def in_small_batches(query: Query) -> Query:
    """Run a model inference query with small Arrow batches, without modifying the caller's session."""

    @wraps(query)
    def wrapper(spark: SparkSession, folder: str) -> DataFrame:
        return query(with_small_batches(spark), folder)

    return wrapper
