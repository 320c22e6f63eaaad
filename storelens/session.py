"""SparkSession builders with the configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xms4g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)

# Use RocksDB because the streaming state for a day of bills does not fit on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job compiles more classes than the default cache holds, and later stages reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lookup joins rely on adaptive query execution to split skewed partitions at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **STATE_SETTINGS,
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings come from ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("storelens").config(map=settings).getOrCreate()


def local_session(cores: int, overrides: dict[str, str] | None = None) -> SparkSession:
    """Return a local session with shuffle partitions and file splits sized for a few cores."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": "8g",
            "spark.driver.defaultJavaOptions": _LOCAL_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "256k",
            "spark.ui.showConsoleProgress": "false",
            **(overrides or {}),
        }
    )
