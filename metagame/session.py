"""Spark session settings that the jobs of this package are planned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (document timestamps are UTC instants), adaptive
# execution for runtime join choice, partition coalescing and skew splitting, and reuse of a
# partitioning on a subset of the join keys (every per-tournament step is hashed by tournament id
# once, and per-player joins then run without another shuffle; a tournament holds at most a few
# thousand entrants, so co-partitioning on tournament id alone cannot create a hot task).
# A tournament document can hold thousands of entrants with their decklists, so the Parquet reader
# decodes them in small batches of rows; the default 4096 rows of such documents overflow a task's
# memory.
DEFAULT_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "metagame",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the package's settings applied on top of ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    ship_package(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names reliable shared storage and is always read from the session.
    ``fallback`` is used only where the setting is unset (local runs and tests).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir() or fallback


def storage_root(spark: SparkSession) -> str:
    """The folder ``spark.checkpoint.dir`` names, where tables and streams outlive an application.

    Spark puts each application's checkpoints in a new folder below it; what must be found again by
    the next application cannot lie there.
    """
    return checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]


def warehouse_dir(spark: SparkSession) -> str:
    """Folder of the tables the refresh jobs write.

    ``spark.metagame.warehouse.dir`` when set; otherwise a ``warehouse`` folder beside the
    checkpoints (``storage_root``), on storage that a cluster shares.
    """
    explicit = spark.conf.get("spark.metagame.warehouse.dir", None)
    if explicit:
        return explicit
    return storage_root(spark) + "/warehouse"


def prepare(spark: SparkSession) -> None:
    """Make any session fit for this package's jobs: settings, the package on the workers, a checkpoint folder.

    Checkpoints go where spark.checkpoint.dir says. A local session without that setting gets a new
    temporary folder; on a cluster, where no machine's own folder will do, this fails.
    """
    import tempfile

    apply_defaults(spark)
    ship_package(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        checkpoint_dir(spark)
    elif sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="metagame-checkpoints-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers (pandas UDFs reference its modules).

    In local mode the package folder is packed into a zip once per application and added with
    ``addPyFile``. On a cluster the package is expected on the executors already (installed, or
    submitted with ``--py-files``), and nothing is written.
    """
    import io
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_metagame_shipped", False) or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = os.path.join(tempfile.mkdtemp(prefix="metagame-pkg-"), "metagame.zip")
    with open(target, "wb") as f:
        f.write(buffer.getvalue())
    sc.addPyFile(target)
    sc._metagame_shipped = True
