"""Session settings the jobs rely on, and the shared storage folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution (runtime
# broadcast decisions from measured sizes, skew-join splitting, partition
# coalescing), tasks of bounded size and Arrow for the grouped pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Samples take a few bytes each in files and shuffles, but over ten times that when a task groups or sorts them.
    # With these sizes a task holds a few million samples, however long the tables are.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "800",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # State of long-running streams on the executors' disks instead of their heaps.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(master: str | None = None, app_name: str = "geoflux",
            shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs expect."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in DEFAULT_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of DEFAULT_CONF to a live session."""
    for k, v in DEFAULT_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings cannot change on a live session
            pass


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster-wide folder for lineage cuts and job state.

    This is the folder named by ``spark.checkpoint.dir``; jobs write their
    tables and checkpoints below it so that every executor can see them.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    return None


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for the grouped pandas steps).

    Zips the package once per application and hands it to ``addPyFile``, the
    standard way Spark distributes Python code to executors. Does nothing when
    the workers can already import it.
    """
    import os
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = shared_dir(spark)
    if base and base.startswith("file:"):
        base = base[len("file:"):]
    if not base or "://" in base:
        import tempfile
        base = tempfile.gettempdir()
    os.makedirs(base, exist_ok=True)
    target = os.path.join(base, f"geoflux-{app}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("geoflux", os.path.relpath(full, pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
