"""SparkSession setup with the recommended configuration. The jobs also work with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Streaming deduplication state retains every ID seen and outgrows the executor heap, so store it on disk in RocksDB.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession:
    """Get or create a session on the master set by ``spark-submit``, or in local mode if ``local_cores`` is given."""
    builder = SparkSession.builder.appName("slatewise").config(map=SETTINGS)
    if local_cores is None:
        return builder.config(map=CLUSTER_SETTINGS).getOrCreate()
    local_settings = {
        "spark.sql.shuffle.partitions": local_cores,
        "spark.driver.memory": local_memory,
    }
    return (
        builder.master(f"local[{local_cores}]").config(map=local_settings).getOrCreate()
    )
