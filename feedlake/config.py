"""Session settings and the job workspace.

Every job in this package computes times in UTC and keeps its intermediate
and output folders below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Only when that setting is missing on a local
master (tests, laptops) does the package create a folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def use_utc(spark: SparkSession) -> None:
    """All timestamps in this package are UTC instants; of repeated JSON keys the last counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def keep_large_state(spark: SparkSession) -> None:
    """Streaming state on local disk, with the checkpoint as its copy, instead of the heap."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir``.  If it is unset and the master is local,
    a fresh folder is made once per session and registered as the
    checkpoint folder; on a cluster an unset value is an error, because a
    machine-local folder is not visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOT:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="feedlake-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root + "/rdd")
        _LOCAL_ROOT[key] = root
    return _LOCAL_ROOT[key]


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def named_folder(spark: SparkSession, kind: str, source: str, name: str) -> str:
    """The lasting folder of the subscription or model ``name`` over the tables in ``source``."""
    if not name or "/" in name:
        raise ValueError(f"bad name {name!r}")
    place = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{kind}/{place}/{name}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"

