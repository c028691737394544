"""Session settings and the shared working folder.

Jobs that write intermediate or serving tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by every
executor and survives the loss of any one of them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

APP_FOLDER = "shopstream"


def use_wall_clock(spark: SparkSession) -> None:
    """Pin the session zone to UTC.

    Sale times are the shop's wall clock with no zone. Keeping them as
    timestamps labelled UTC means date parts, formatting and parsing never
    shift a sale to another day, whatever zone the cluster runs in.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for this application's files.

    The cluster's ``spark.checkpoint.dir`` is used when it is set. Only a
    local-mode session without that setting gets a folder of its own, which is
    then set as the context's checkpoint folder.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", None) or spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopstream-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where a job reads the same expensive intermediate result more than
    once; a lost executor then costs a re-read, not a recomputation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def parallelism(spark: SparkSession) -> int:
    """The session's default parallelism (its total executor cores)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.default.parallelism", "8"))


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{APP_FOLDER}/{job}/{uuid.uuid4().hex}"
