"""Spark session setup and the size thresholds at which operators switch execution strategy."""

from collections.abc import Mapping
from enum import Enum

from pyspark import SparkConf
from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for each column expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Use RocksDB because the streaming jobs keep per-movie state, which may exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 16


class Limit(Enum):
    """Session settings that select an execution strategy or limit memory use. They do not affect results."""

    BROADCAST_ROWS = ("spark.reelwright.broadcastRows", 1_000_000)
    BROADCAST_BYTES = ("spark.reelwright.broadcastBytes", 16 << 20)
    HOT_KEY_ROWS = ("spark.reelwright.hotKeyRows", 250_000)
    COMPARED_TEXTS = ("spark.reelwright.comparedTexts", 500)
    BLOCK_ENTRIES = ("spark.reelwright.blockEntries", 1_500_000)
    FOLD_EVERY = ("spark.reelwright.foldEvery", 20)
    WHOLE_FILE_BYTES = ("spark.reelwright.wholeFileBytes", 32 << 20)
    PIECE_BYTES = ("spark.reelwright.pieceBytes", 256 << 10)
    RECORD_BYTES = ("spark.reelwright.recordBytes", 33 << 20)

    def __init__(self, key: str, default: int) -> None:
        self.key = key
        self.default = default

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit the session's file listing parallelism to about one task per core, unless it is already configured.

    By default Spark launches one task per path, and each task result sent to the driver is several times larger than
    the file's metadata. The setting must persist because streaming queries list files again for every micro-batch.
    """
    num_tasks = max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS)
    spark.conf.set(
        _LISTING_PARALLELISM_KEY,
        spark.conf.get(_LISTING_PARALLELISM_KEY, str(num_tasks)),
    )


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create a new one. ``master`` defaults to the value passed to ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    conf = (
        SparkConf()
        .setAppName("reelwright")
        .setAll(list({**_STARTUP_CONFIG, **(settings or {})}.items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
