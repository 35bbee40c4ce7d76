"""Reading landed listing files: day CSVs in any column layout, and dirty CSVs.

Day files are named ``<yyyy-MM-dd>-<City>-<Site>.csv`` and carry one of
several column layouts, named by their header.  All files are read in one
pass with a wide positional schema; the first row of each file maps positions
to column names, so files of every layout are read together and stacked by
name.  City and site come from the file name.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcast.functions.dates import file_date
from tourcast.functions.shipping import ship_by_value
from tourcast.session import materialize

ship_by_value(__name__)

# Header names used in landed files, and the column each one fills.
HEADER_NAMES = {
    "Tytul": "title", "Tytul URL": "url", "Tytul Url": "url", "Cena": "list_price",
    "Przecena": "sale_price", "Opinia": "rating", "IloscOpini": "review_count", "Tekst": "card_text",
    "Data zestawienia": "snapshot_date", "Pozycja": "position", "Kategoria": "category_raw",
    "Booked": "booked", "SiteUse": "site", "Miasto": "city", "VPN_City": "vantage",
    "ingest_seq": "ingest_seq",
}
RAW_COLUMNS = ("title", "url", "list_price", "sale_price", "rating", "review_count", "card_text",
               "snapshot_date", "position", "category_raw", "booked", "site", "city", "vantage",
               "source_file", "ingest_seq")
FILE_NAME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})-([^/]+)-([A-Za-z]+)\.csv"
WIDTH = 24
TASKS_PER_CORE = 8
PARSER_BUFFER = 1 << 16  # characters; the usual 1 << 20 are allotted anew for every small file
# Read a landing folder as one root, recursing into it: listing thousands of
# files as separate root paths would start one listing task per file.
FOLDER_SCAN = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}


def _wide_schema() -> str:
    return ", ".join(f"_c{i} string" for i in range(WIDTH))


def _stack_by_name(batches):
    """Rows of day files, in file order, with their columns picked by each file's first row.

    A file's rows come one after the other and may span batches.
    """
    wanted = [c for c in dict.fromkeys(HEADER_NAMES.values()) if c != "city"]
    target = pa.schema([(c, pa.string()) for c in [*wanted, "_file"]])
    file, layout = None, ()
    for batch in batches:
        if not batch.num_rows:
            continue
        files = batch.column("_file")
        changes = pc.indices_nonzero(pc.not_equal(files.slice(1), files.slice(0, len(files) - 1))).to_pylist()
        begins = [0, *[i + 1 for i in changes]]
        firsts = batch.take(pa.array(begins)).to_pylist()
        rows: dict[tuple, list[int]] = {}
        for begin, end, first in zip(begins, [*begins[1:], batch.num_rows], firsts):
            if first["_file"] != file:
                file, begin = first.pop("_file"), begin + 1
                layout = tuple((name or "").strip("\ufeff") for name in first.values())
            rows.setdefault(layout, []).extend(range(begin, end))
        for names, places in rows.items():
            part = batch.take(pa.array(places, pa.int64()))
            columns = []
            for column in wanted:
                found = [part.column(names.index(n)) for n, c in HEADER_NAMES.items() if c == column and n in names]
                columns.append(pc.coalesce(*found) if found else pa.nulls(len(places), pa.string()))
            yield pa.RecordBatch.from_arrays([*columns, part.column("_file")], schema=target)


def read_snapshots(spark: SparkSession, path: str, day: str | None = None, escape: str = '"') -> DataFrame:
    """All rows of the day files under the folder ``path`` (optionally one ``day``), stacked by column name.

    Columns a layout lacks are NULL; ``source_file``, ``city`` and, when
    absent, ``site`` come from the file name.  Quotes inside quoted fields
    are doubled, as pandas writes them (``escape``).
    """
    # With multiLine no file is split, so a task meets a file's first row before its others.
    data = (spark.read.schema(_wide_schema()).option("header", False).option("multiLine", True)
            .option("escape", escape).option("mode", "PERMISSIVE").option("inputBufferSize", PARSER_BUFFER)
            .options(**FOLDER_SCAN).csv(path).withColumn("_file", F.col("_metadata.file_path")))
    name = F.regexp_extract(F.col("_file"), FILE_NAME, 0)
    if day:
        data = data.filter(file_date(name) == F.lit(day).cast("date"))
    columns = [c for c in dict.fromkeys(HEADER_NAMES.values()) if c != "city"]
    # A scan of many small files has thousands of tiny tasks; each would start Python anew.
    data = data.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    rows = data.mapInArrow(_stack_by_name, ", ".join(f"{c} string" for c in [*columns, "_file"]))
    return rows.select(
        *[c for c in columns if c not in ("site", "ingest_seq")],
        F.coalesce("site", F.regexp_extract(F.col("_file"), FILE_NAME, 3)).alias("site"),
        F.regexp_extract(F.col("_file"), FILE_NAME, 2).alias("city"),
        name.alias("source_file"),
        F.col("ingest_seq").try_cast("bigint").alias("ingest_seq")).select(*RAW_COLUMNS)


def read_dirty_csv(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """CSV files under the folder ``path`` read as UTF-8, falling back to Latin-1 per file.

    Returns ``(good, bad)``: rows that fit ``schema``, and the lines that do
    not (``line``), each with its ``file`` and the ``encoding`` it was read in.

    The files are parsed once as Latin-1, which maps every byte to one
    character and so loses nothing.  A map-side aggregate flags each file
    whose text is valid UTF-8 (one small row per file, joined back), and the
    text columns of those files are decoded again as UTF-8 from the same
    bytes.  Nothing passes through the driver and no file is read twice for
    its rows.  The parsed rows are materialised once, because Spark does not
    split a raw scan on its corrupt-record column alone.
    """
    full = f"{schema}, _corrupt string"
    parsed = (spark.read.schema(full).option("header", True).option("encoding", "ISO-8859-1")
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt")
              .options(**FOLDER_SCAN).csv(path)
              .withColumn("file", F.col("_metadata.file_path")))
    texts = [f.name for f in parsed.schema.fields if f.dataType.simpleString() == "string" and f.name != "file"]

    def raw_bytes(c):
        return F.encode(F.col(c), "ISO-8859-1")

    valid = F.is_valid_utf8(raw_bytes(texts[0])) if texts else F.lit(True)
    for c in texts[1:]:
        valid = valid & F.coalesce(F.is_valid_utf8(raw_bytes(c)), F.lit(True))
    flags = parsed.groupBy("file").agg(F.bool_and(F.coalesce(valid, F.lit(True))).alias("_utf8"))
    utf8 = F.col("_utf8")
    rows = materialize(parsed.join(flags, "file").select(
        *[F.when(utf8, F.decode(raw_bytes(f.name), "UTF-8")).otherwise(F.col(f.name)).alias(f.name)
          if f.name in texts else F.col(f.name) for f in parsed.schema.fields if f.name != "file"],
        F.when(utf8, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"), "file"))
    good = rows.filter(F.col("_corrupt").isNull()).drop("_corrupt")
    bad = rows.filter(F.col("_corrupt").isNotNull()).withColumnRenamed("_corrupt", "line")
    return good, bad
