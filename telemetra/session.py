"""Session settings and the shared folder where jobs keep their tables.

Jobs write their output tables, stream checkpoints and lineage cuts under
the folder the cluster names in ``spark.checkpoint.dir``, which must be
shared storage (HDFS, S3 and the like) so that every executor, and a
restarted driver, sees the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the pipeline relies on, applied by ``configure``.
PIPELINE_CONF = {
    # Microsecond timestamps keep Parquet min/max statistics usable for
    # time-range pushdown; the INT96 default carries none.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Runtime re-planning: coalesce small shuffles, broadcast a join side
    # only once its measured size is below the threshold, split skewed
    # partitions of sort-merge joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the pipeline's session settings to an existing session."""
    for key, value in PIPELINE_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "telemetra", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the pipeline's settings, UTC time and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false", **PIPELINE_CONF, **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    Read from the session (``spark.checkpoint.dir`` or a directory set with
    ``setCheckpointDir``). Only a local-mode session without one gets a new
    private folder; on a cluster an unset folder is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    sc = _context(spark)
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            return configured
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        folder = tempfile.mkdtemp(prefix="telemetra-")
        spark.conf.set("spark.checkpoint.dir", folder)
        return folder
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="telemetra-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Cuts the lineage so that several consumers of ``df`` read the stored
    rows instead of recomputing them, and a lost executor costs a re-read,
    not a recomputation from the source.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def workspace(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/telemetra/{name}-{uuid.uuid4().hex[:12]}"
