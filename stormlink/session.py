"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Temporary folders of local sessions without that setting, which can't change once a session runs.
_local_folders: dict[str, str] = {}


def build_session(master: str | None = None, app: str = "stormlink", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The master and the number of shuffle partitions are set only if given here, so what
    ``spark-submit`` or the cluster's defaults say stays in force.

    Timestamps in the tables are zone-less; pinning the session zone to UTC keeps the few
    zone-aware conversions (``convert_timezone``) unambiguous.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every executor
    can reach. Only a local session without that setting gets a fresh temporary folder, which
    is then registered as the checkpoint folder too.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    app = spark.sparkContext.applicationId
    if app not in _local_folders:
        _local_folders[app] = tempfile.mkdtemp(prefix="stormlink-")
        spark.sparkContext.setCheckpointDir(os.path.join(_local_folders[app], "checkpoints"))
    return _local_folders[app]


def new_output_path(spark: SparkSession, name: str, base: str | None = None) -> str:
    """A new, unused folder path named ``<name>_<epoch seconds>_<random>`` under ``base``.

    The epoch suffix follows the naming of earlier saved sets; the random part keeps two
    writes in the same second apart.
    """
    root = (base or work_dir(spark)).rstrip("/")
    return f"{root}/{name}_{int(time.time())}_{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable (shared) folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/checkpoints")
