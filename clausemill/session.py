"""SparkSession helpers with defaults tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoints once the application no longer references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression quadruples planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_ROW_GROUP_BYTES = 128 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("clausemill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def copy_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a new session with the same configuration, applying ``defaults`` for unset keys.

    Calling ``getOrCreate`` on an existing session also records settings that cannot be modified at runtime, such
    as driver memory. They have no effect on that session and are skipped when copying.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - inherited_conf.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as exc:
            if not exc.getCondition().startswith("CANNOT_MODIFY"):
                raise
    return session


def with_small_batches(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with Arrow batches capped at 4 MB, unless a limit is already configured.

    Spark's default is 10,000 rows or 64 MB, and a Python worker keeps one batch in memory while reading the next.
    """
    return copy_session(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
    )


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let each task write up to ``folders`` partitions concurrently, avoiding a sort by partition key.

    The Parquet row group size is divided among the writers to keep total buffer memory the same. The previous
    settings are restored on exit.
    """
    settings = {
        # Add one because Spark falls back to sorting when the limit is reached, not when it is exceeded.
        "spark.sql.maxConcurrentOutputFileWriters": folders + 1,
        "parquet.block.size": int(
            spark.conf.get("parquet.block.size", str(_ROW_GROUP_BYTES))
        )
        // folders,
    }
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
