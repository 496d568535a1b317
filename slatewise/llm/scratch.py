"""Free intermediate disk space as soon as a step of a long-running job has written its result."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from slatewise.workspace import scratch_path, scratch_scope

# Makes Spark delete a query's shuffle files when the query ends, instead of at some later garbage collection.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def keeps_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Eagerly materialize ``step`` to a scratch table, and delete its intermediate scratch tables and shuffle files.

    The first argument of ``step`` must be a DataFrame. Shuffle cleanup is enabled on its session while the step runs,
    and the previous setting is restored afterwards.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        path = scratch_path(spark)
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with scratch_scope(spark):
                result = step(df, *args, **kwargs)
                result.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(result.schema).parquet(path)

    return wrapper
