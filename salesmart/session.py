"""Spark session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions (hot customers and products) and
# turns joins into broadcasts when a side turns out small at run time. Stream
# state lives in RocksDB on local disk rather than on the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "salesmart",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir`` as configured for the session. Only a local
    session without that setting gets a fresh folder of its own; a cluster
    session without it is an error, since a machine-local folder would not be
    visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesmart-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/salesmart/{purpose}-{uuid.uuid4().hex[:12]}"


# Rows are moved in parts: so many bytes travel to a Python worker at once, and so many rows of a
# Parquet file are decoded at once. Spark's defaults, 64 MB and 4096 rows, take several times their
# size in the worker and in the executor when rows hold long texts.
SPARK_PARTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "67108864b", "spark.sql.parquet.columnarReaderBatchSize": "4096"}
SMALL_PARTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m", "spark.sql.parquet.columnarReaderBatchSize": "512"}


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers (once per SparkContext).

    Jobs that run Python on the executors (workbook decoding, stateful stream
    operators) call this; it zips the installed package into the shared folder
    and adds it with ``addPyFile``, which is how Spark ships Python code. Where a session
    has Spark's default size for the parts that rows are moved in, it gets a smaller one.
    """
    for setting, size in SMALL_PARTS.items():
        if spark.conf.get(setting) == SPARK_PARTS[setting]:
            spark.conf.set(setting, size)
    sc = spark.sparkContext
    if getattr(sc, "_salesmart_shipped", False):
        return
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = scratch_dir(spark, "pyfiles")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    if "://" in local:
        local = tempfile.mkdtemp(prefix="salesmart-pyfiles-")
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "salesmart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        root = os.path.dirname(package_dir)
        for base, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    sc._salesmart_shipped = True
