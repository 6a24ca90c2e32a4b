"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "freqboard") -> SparkSession:
    """A local session with the settings the library assumes.

    UTC session time, AQE on, the web UI off. On a cluster, build the session
    the usual way; the library only needs ``spark.checkpoint.dir`` set to a
    shared folder for jobs that write state.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    In local mode an unset folder is replaced by a fresh temporary one, since
    the driver is the only machine. On a cluster an unset folder is an error:
    state written to a machine-local folder would be lost with its executor.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example with spark.sparkContext.setCheckpointDir)"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="freqboard-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run's output."""
    return f"{checkpoint_dir(spark)}/freqboard/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back, cutting its lineage.

    Used where one intermediate result feeds two branches of a plan (for
    example per-item totals feeding both a sketch and its lookups), so the
    source is scanned and aggregated once, and a lost executor is recovered
    from the shared folder instead of by recomputing from the source.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
