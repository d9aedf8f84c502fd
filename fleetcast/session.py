"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings that suit the plans of this library on any cluster size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the plans rely on (adaptive execution, dynamic overwrite)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables (ingest, model stores, streaming checkpoints) put
    them under this folder so that every executor can reach them and they
    survive the loss of any machine. On a cluster the setting is required; a
    local-mode session without it gets a fresh temporary folder.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared folder; a fresh local one serves.
        root = tempfile.mkdtemp(prefix="fleetcast-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster "
            "(for example with SparkContext.setCheckpointDir) before running jobs that write tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/fleetcast/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


_SHIPPED: set[str] = set()


def ship_to_workers(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Grouped pandas functions refer to fleetcast modules; executors that do not
    have the package installed receive it as a zip through ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import os
    import zipfile

    import fleetcast

    pkg = os.path.dirname(os.path.abspath(fleetcast.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="fleetcast-pkg-"), "fleetcast.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("fleetcast", os.path.relpath(full, pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables (bounded by keys x snapshots) that
    several branches of one plan read, so the fact table behind them is
    scanned once instead of once per branch. The checkpoint is reliable: it
    survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Largest number of rows of a per-key side table that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df, max_rows: int = MAX_BROADCAST_ROWS):
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    For per-key tables (fences, bounds, fitted values) whose key set comes
    from user data, such as named regions; beyond the limit the join is left
    to a shuffle, which adaptive execution can still split when keys are hot.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
