"""Session helpers: a tuned SparkSession builder and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession


# Target bytes per shuffle partition: small enough to sort and aggregate without heavy spills.
PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES,
                           minimum: int = 200) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``.

    Adaptive execution coalesces small partitions after each stage, so starting high costs
    little, while starting too low makes partitions spill (100 TB gives about 800,000 x 128 MB).
    """
    return max(minimum, -(-int(input_bytes) // partition_bytes))


def build_session(master: str | None = None, app_name: str = "tidepool",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here relies on.

    UTC session time makes epoch-second event times print and window identically everywhere,
    and adaptive execution re-plans joins, splits skewed partitions and coalesces small ones
    at run time. With ``input_bytes`` the shuffle partition count is sized to the input.
    """
    if shuffle_partitions is None and input_bytes is not None:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory. Jobs that write
    intermediate tables, stream checkpoints or sink output put them below this folder, so
    they survive the loss of an executor and are visible to every node.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "no shared checkpoint folder: set spark.checkpoint.dir (or call "
                "sparkContext.setCheckpointDir) to a folder every executor can reach")
        # A single-machine session: its own disk is the shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidepool-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tidepool/{purpose}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session's executors.

    Operators that run Python on executors (grouped pandas functions, per-partition sketches,
    keyed stream state) pickle references to functions of this package. Where the package is
    not installed on the executors, a zip of it is distributed with ``addPyFile``, once per
    application.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tidepool-package-")
    archive = shutil.make_archive(os.path.join(staging, "tidepool"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="tidepool")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df):
    """Cut a long lineage: write ``df`` to the shared checkpoint folder and read it back.

    Used between chained scans that would otherwise recompute their whole input in each branch.
    The written copy survives executor loss, unlike a cache.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
