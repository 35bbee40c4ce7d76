"""Session helpers: sensible defaults for the jobs and a shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast decisions,
# skew-join splitting, partition coalescing) and UTC for any zoned timestamps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tourcast", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above and the UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Folders made by this process, per application, so that they can be removed after use.
_made: dict[str, list[str]] = {}


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder that the driver and all executors share.

    It lies under the cluster's checkpoint folder (``spark.checkpoint.dir``) or, where
    none is set, under the session's warehouse, never under a machine-local folder.
    """
    base = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir") + "/_staged")
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _made.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def stage(df: DataFrame, name: str = "stage") -> str:
    """Write ``df`` once as Parquet into a fresh shared folder and return the folder."""
    target = shared_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(target)
    return target


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers and cut its lineage.

    The staged Parquet copy survives lost executors and is scanned with column pruning and
    filter pushdown by every consumer.  (A reliable ``checkpoint()`` would compute the plan
    twice and store rows serialised.)  ``remove_staged`` deletes it after use.
    """
    return df.sparkSession.read.parquet(stage(df))


def remove_staged(spark: SparkSession, *paths: str) -> None:
    """Delete folders made by ``shared_dir`` in this process: those named, or all of them.

    Call it without paths once a job's result has been written or collected.
    """
    made = _made.get(spark.sparkContext.applicationId, [])
    for path in [p for p in made if p in paths or not paths]:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        made.remove(path)
