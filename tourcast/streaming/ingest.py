"""Incremental refinement of landed listing files with Structured Streaming.

Each landed file (the rows of one ``<date>-<city>-<site>.csv`` collection)
is read once by a file stream with a checkpoint, so a restarted job resumes
after the last committed batch.  Processed files are archived by the source.
Every micro-batch is idempotent under replay:

1. its raw rows are written to a "seen" table partitioned by collection day
   and batch id, overwriting only that batch's partitions;
2. every day the batch touches is rebuilt from *all* raw rows seen for that
   day so far, and written over that day's refined partition only;
3. its own rows without a readable day go to the quarantine, once.

``ingest_available`` does step 2 once, after all batches of a backlog, so that files of one day
in many batches do not rebuild it many times.

So a late file replaces its day with the refinement of every file of that
day, never only the new rows, and the final table equals a batch refinement
of everything landed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcast.functions.dates import snapshot_date
from tourcast.operators import listings as L
from tourcast.operators.listings import REFINED_COLUMNS
from tourcast.session import remove_staged, stage
from tourcast.sources.layers import _fs

RAW_SCHEMA = ("title string, url string, list_price string, sale_price string, rating string, "
              "review_count string, card_text string, snapshot_date string, position string, "
              "category_raw string, booked string, site string, city string, vantage string, "
              "source_file string, ingest_seq bigint")
NO_DAY = "unreadable"


def _day_key(df: DataFrame):
    return F.coalesce(snapshot_date(F.col("snapshot_date")).cast("string"), F.lit(NO_DAY))


def _rebuild_days(seen: DataFrame, touched: DataFrame, refined_path: str) -> None:
    """Write the days of the ``touched`` rows anew, each from all its rows in ``seen``."""
    # Days are folders of the seen table, so finding them reads few small files.
    days = [r["day"] for r in touched.filter(F.col("day") != NO_DAY).select("day").distinct().collect()]
    if days:
        rows = seen.filter(F.col("day").isin(days)).drop("day", "batch_id")
        (L.refined(rows).select(*REFINED_COLUMNS).hint("rebalance", "snapshot_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date")
         .parquet(refined_path))


def _seen_rows(spark: SparkSession, seen_path: str) -> DataFrame:
    return spark.read.schema(f"{RAW_SCHEMA}, day string, batch_id int").parquet(seen_path)


def _process_batch(spark: SparkSession, seen_path: str, refined_path: str, quarantine_path: str, rebuild: bool = True):
    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[c.split()[0] for c in RAW_SCHEMA.split(", ")])
        staged = rows.withColumn("day", _day_key(rows)).withColumn("batch_id", F.lit(batch_id))
        (staged.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(seen_path))
        # The batch's rows are read back from its own seen partitions rather than by scanning its input again.
        seen = _seen_rows(spark, seen_path)
        own = seen.filter(F.col("batch_id") == batch_id)
        (L.refine_listings(own.filter(F.col("day") == NO_DAY).drop("day", "batch_id"))[1]
         .withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_path))
        if rebuild:
            _rebuild_days(seen, own, refined_path)
    return run


def _rebuild_waiting_days(spark: SparkSession, state_path: str) -> None:
    """Rebuild every day that got rows since the last call, and note the batches covered.

    A run that breaks off before the note leaves the same days to the next one.
    """
    base = state_path.rstrip("/")
    fs, noted = _fs(spark, f"{base}/rebuilt")
    done = spark.read.schema("batch_id int").parquet(f"{base}/rebuilt").agg(F.max("batch_id")).first()[0] if fs.exists(noted) else None
    seen = _seen_rows(spark, f"{base}/seen")
    waiting = seen.filter(F.col("batch_id") > (-1 if done is None else done))
    last = waiting.agg(F.max("batch_id")).first()[0]
    if last is not None:
        _rebuild_days(seen, waiting, f"{base}/refined")
        spark.range(1).select(F.lit(last).alias("batch_id")).write.mode("append").parquet(f"{base}/rebuilt")


def ingest_incrementally(spark: SparkSession, landing_path: str, state_path: str, archive_path: str,
                         max_files_per_trigger: int | None = 10_000, trigger_once: bool = True, rebuild: bool = True):
    """Refine every file landed under ``landing_path`` that has not been refined yet.

    ``state_path`` holds the stream checkpoint, the seen-rows table, the
    refined table (``refined/``, partitioned by collection day) and the
    quarantine.  Processed input files move to ``archive_path`` once a later
    batch starts; ``ingest_available`` also archives those of the last one.  Returns the
    started query; with ``trigger_once`` it processes what is available and
    stops.  ``max_files_per_trigger`` bounds a micro-batch, so a backfill of
    many landed files runs as several batches rather than one.  Each batch rebuilds
    the days it touches, or with ``rebuild=False`` only stores its rows for a later rebuild.
    """
    base = state_path.rstrip("/")
    stream = (spark.readStream.schema(RAW_SCHEMA).option("cleanSource", "archive")
              .option("sourceArchiveDir", archive_path))
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    source = stream.parquet(landing_path)
    writer = (source.writeStream.foreachBatch(_process_batch(spark, f"{base}/seen", f"{base}/refined",
                                                             f"{base}/quarantine", rebuild))
              .option("checkpointLocation", f"{base}/checkpoint"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available(spark: SparkSession, landing_path: str, state_path: str, archive_path: str,
                     max_files_per_trigger: int | None = 10_000) -> DataFrame:
    """Refine and archive every file landed so far, and return the refined table.

    However many batches the files take, each day they touch is rebuilt once, after the last batch.
    The stream archives a batch's files when it starts the next batch.  So after the landed files an
    empty one follows, which makes a last batch of its own and is removed again.  A run that
    breaks off leaves files to the next one, which archives them in the same way.
    """
    threads = "spark.sql.streaming.fileSource.cleaner.numThreads"
    before = spark.conf.get(threads)
    spark.conf.set(threads, "0")  # files are moved before the batch goes on, not beside it
    try:
        ingest_incrementally(spark, landing_path, state_path, archive_path, max_files_per_trigger, rebuild=False).awaitTermination()
        aside = stage(spark.createDataFrame([], RAW_SCHEMA).coalesce(1), "closing")
        fs, source = _fs(spark, aside)
        file = next(f.getPath() for f in fs.listStatus(source) if f.getPath().getName().endswith(".parquet"))
        target_fs, target = _fs(spark, f"{landing_path.rstrip('/')}/closing-{uuid.uuid4().hex}.parquet")
        spark._jvm.org.apache.hadoop.fs.FileUtil.copy(fs, file, target_fs, target, False, spark._jsc.hadoopConfiguration())
        remove_staged(spark, aside)
        ingest_incrementally(spark, landing_path, state_path, archive_path, max_files_per_trigger, rebuild=False).awaitTermination()
        target_fs.delete(target, False)
    finally:
        spark.conf.set(threads, before)
    _rebuild_waiting_days(spark, state_path)
    return refined_table(spark, state_path)


def refined_table(spark: SparkSession, state_path: str) -> DataFrame:
    """The refined listings written by :func:`ingest_incrementally`, in the refined column order."""
    return spark.read.parquet(f"{state_path.rstrip('/')}/refined").select(*REFINED_COLUMNS)
