"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for.  AQE re-plans joins and aggregates from
# measured shuffle sizes (runtime broadcast, partition coalescing, skew-join
# splitting); ANSI mode stays on so overflow and bad casts fail loudly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs assume (all are SQL confs)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``.  The library never
    invents one: a job that needs durable scratch space fails when the
    setting is missing, because a machine-local folder would not survive the
    loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path)"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared folder."""
    return f"{shared_dir(spark)}/tessel/{job}/run-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there.
    Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and cut its lineage.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
