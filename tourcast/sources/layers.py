"""Storage layers: partitioned landings, versioned tables, upserts and CSV extracts.

Paths are any Hadoop URI.  A versioned table is a folder of numbered
versions (``v000001``, ``v000002``, ...); writers add the next version and
readers take the newest, so a job never overwrites the table it reads.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcast.operators.registry import upsert

_VERSION = re.compile(r"^v(\d{6})$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """Folder of the newest complete version, if any, and the number of the next one."""
    fs, p = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    numbers = sorted((int(m.group(1)) for m in map(_VERSION.match, names) if m), reverse=True)
    folders = (f"{path.rstrip('/')}/v{n:06d}" for n in numbers)
    # A version without its marker was damaged or written by a job that did not end.
    complete = next((f for f in folders if fs.exists(_fs(spark, f"{f}/_SUCCESS")[1])), None)
    return complete, numbers[0] + 1 if numbers else 1


def has_versions(spark: SparkSession, path: str) -> bool:
    return _versions(spark, path)[0] is not None


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version; a table read once stays as it was, whatever is written later."""
    folder, _ = _versions(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete table version under {path}")
    return spark.read.parquet(folder)


def _rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder in one step unless ``target`` exists."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(hadoop.Path(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(hadoop.Path(source), hadoop.Path(target), options)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise


def write_version(df: DataFrame, path: str, number: int | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path`` and return its folder.

    The rows are written aside first and become a version by renaming their folder, so readers see
    the old version or the new one, and a job that breaks off leaves the table as it was.  With
    ``number`` the version must be that one; ``FileExistsError`` says that another writer made it.
    The file system must refuse to rename onto an existing folder, as HDFS does; on local disks two
    writers within the same instant are not told apart.
    """
    spark = df.sparkSession
    aside = f"{path.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(aside)
    while True:
        target = f"{path.rstrip('/')}/v{number or _versions(spark, path)[1]:06d}"
        if _rename(spark, aside, target):
            return target
        if number:
            fs, made_here = _fs(spark, aside)
            fs.delete(made_here, True)
            raise FileExistsError(target)


def update_table(spark: SparkSession, path: str, change: Callable[[DataFrame | None], DataFrame]) -> str:
    """Write ``change(current table)`` as the next version; the table is None before the first one.

    If another writer is faster, the change is made again on that writer's version, so no rows are lost.
    """
    while True:
        folder, number = _versions(spark, path)
        try:
            return write_version(change(spark.read.parquet(folder) if folder else None), path, number)
        except FileExistsError:
            continue


def upsert_table(spark: SparkSession, source: DataFrame, path: str, keys: Sequence[str]) -> str:
    """Upsert ``source`` by ``keys`` into the versioned table at ``path``, creating it if absent.

    Target rows without a matching source row are kept; none is deleted.
    """
    return update_table(spark, path, lambda table: source if table is None else upsert(table, source, keys))


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write partitioned Parquet, replacing only the partitions present in ``df``.

    Rows are rebalanced by the partition columns, so each folder gets few
    files, while adaptive execution splits a partition value that holds a
    large share of the rows over several writer tasks.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def append_layer(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Append fragments to a landing layer (never rewrites what is there)."""
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def write_layer(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "append") -> None:
    """Land rows in a storage layer partitioned by ``partition_cols``.

    ``append`` adds fragments next to what is there; ``skip`` writes only the
    partitions the layer does not hold yet, so a day that has landed is never
    overwritten; ``overwrite`` replaces the partitions present in ``df``.
    """
    cols = list(partition_cols)
    if mode == "overwrite":
        write_partitions(df, path, cols)
        return
    if mode == "skip":
        fs, p = _fs(df.sparkSession, path)
        if fs.exists(p):
            landed = df.sparkSession.read.parquet(path).select(*cols).distinct()
            df = df.join(landed, cols, "left_anti")
    elif mode != "append":
        raise ValueError(f"unknown layer write mode {mode!r}")
    append_layer(df, path, cols)


# Columns a product history report reads from the refined layer.
HISTORY_COLUMNS = ("site", "uid", "url", "title", "city", "category_raw", "snapshot_date", "position",
                   "list_price", "sale_price", "rating", "review_count", "booked")


def read_history(spark: SparkSession, path: str, city: str | None = None, uid: str | None = None) -> DataFrame:
    """The history columns of the refined layer at ``path``, optionally for one city or product.

    Raises ``FileNotFoundError`` when no refined table is there.  The city
    and product filters reach the Parquet scan as pushed filters.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        raise FileNotFoundError(f"no refined table at {path}")
    df = spark.read.parquet(path)
    if city is not None:
        df = df.filter(F.col("city") == city)
    if uid is not None:
        df = df.filter(F.col("uid") == uid)
    return df.select(*[c for c in HISTORY_COLUMNS if c in df.columns])


def export_csv(df: DataFrame, out_dir: str, as_of, name: str) -> str | None:
    """A dated CSV extract with a header row; nothing is written when ``df`` is empty."""
    if df.isEmpty():
        return None
    target = f"{out_dir.rstrip('/')}/{name}_{as_of}"
    df.write.mode("overwrite").option("header", True).csv(target)
    return target
