"""Backfill of daily workbooks: every data sheet of every ``<Site> - <yyyy-MM-dd>.xlsx`` file.

A day's listing files were combined into one workbook per site with one sheet
per city.  This job reads an archive of such workbooks back into raw listing
rows.  Workbooks are read as whole files (``binaryFile``), so Spark spreads
them over tasks; inside a task each workbook is opened as the zip package it
is and its sheets are streamed row by row, never held whole as a frame.
Control sheets are skipped, the sheet name is the city, and site and date come
from the file name.  Header names map to raw listing columns exactly as for
day CSV files, so every sheet layout stacks into one table.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from itertools import islice
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourcast.functions.shipping import ship_by_value
from tourcast.sources.snapshots import HEADER_NAMES

ship_by_value(__name__)

# Sheets that hold bookkeeping, not listings.
CONTROL_SHEETS = ("Sheet1", "Data", "Re-Run", "DONE")
WORKBOOK_NAME = r"([^/]+) - ([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx$"

FIELDS = ("title", "url", "list_price", "sale_price", "rating", "review_count", "card_text",
          "snapshot_date", "position", "category_raw", "booked", "vantage", "ingest_seq")
CELL_SCHEMA = ", ".join(f"{c} string" for c in FIELDS) + ", sheet string, sheet_row int, workbook string"
ROWS_PER_BATCH = 5000
CHUNK = 1 << 18  # bytes of a sheet parsed at a time

# Built-in number formats that show a date or time.
DATE_FORMAT_IDS = frozenset(range(14, 23)) | frozenset(range(45, 48))
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``AB12``."""
    idx = 0
    for ch in ref:
        if not ch.isalpha():
            break
        idx = idx * 26 + (ord(ch.upper()) - 64)
    return idx - 1


def _unescape(text: str) -> str:
    """Undo the format's ``_xHHHH_`` escapes of characters XML cannot hold."""
    return ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _parsed(book: zipfile.ZipFile, part: str, parser, ready: list):
    """Feeds a part to an event parser and yields what its handlers put into ``ready``."""
    with book.open(part) as fh:
        while chunk := fh.read(CHUNK):
            parser.Parse(chunk, False)
            yield from ready
            ready.clear()
    parser.Parse(b"", True)
    yield from ready


def _event_parser(start, end, chars):
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, chars
    return parser


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    """The text of every string item, rich-text runs joined."""
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    ready: list[str] = []
    runs: list[str] = []
    inside = False

    def start(tag, _):
        nonlocal inside
        inside = tag == "t" or tag.endswith(":t")

    def chars(text):
        if inside:
            runs.append(text)

    def end(tag):
        nonlocal inside
        inside = False
        if tag == "si" or tag.endswith(":si"):
            ready.append(_unescape("".join(runs)))
            runs.clear()

    return list(_parsed(book, "xl/sharedStrings.xml", _event_parser(start, end, chars), ready))


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ElementTree.fromstring(book.read("xl/styles.xml"))
    custom = set()
    for fmt in root.iter():
        if _local(fmt.tag) == "numFmt":
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", fmt.get("formatCode", "")).lower()
            if any(ch in code for ch in "dy"):
                custom.add(int(fmt.get("numFmtId")))
    styles = set()
    for block in root:
        if _local(block.tag) == "cellXfs":
            for i, xf in enumerate(block):
                fmt_id = int(xf.get("numFmtId", "0"))
                if fmt_id in DATE_FORMAT_IDS or fmt_id in custom:
                    styles.add(i)
    return styles


def _sheet_parts(book: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(sheet name, part path)`` in workbook order."""
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter() if _local(r.tag) == "Relationship"}
    out = []
    for sheet in ElementTree.fromstring(book.read("xl/workbook.xml")).iter():
        if _local(sheet.tag) != "sheet":
            continue
        rid = next(v for k, v in sheet.attrib.items() if _local(k) == "id")
        part = target[rid]
        part = part.lstrip("/") if part.startswith("/") else posixpath.normpath(posixpath.join("xl", part))
        out.append((sheet.get("name"), part))
    return out


def _serial_to_text(value: str) -> str:
    days = float(value)
    stamp = EXCEL_EPOCH + dt.timedelta(days=days)
    return stamp.strftime("%Y-%m-%d %H:%M:%S") if days % 1 else stamp.strftime("%Y-%m-%d")


def _cell_value(kind: str, style: str, raw: str, date_styles: set[int]) -> str:
    if kind == "inlineStr":
        return _unescape(raw)
    if kind == "b":
        return "True" if raw == "1" else "False"
    if kind == "n" and int(style) in date_styles:
        return _serial_to_text(raw)
    if kind == "n" and raw.endswith(".0"):
        return raw[:-2]
    return raw


def _sheet_rows(book, part, strings, date_styles):
    """Each non-empty row of a sheet as a list of cell texts (None for an empty cell)."""
    ready: list[list] = []
    row: list = []
    texts: list[str] = []
    columns: dict[str, int] = {}  # by the letters of a cell reference
    cell: dict[str, str] = {}
    wanted, inside = "v", False

    def start(tag, attributes):
        nonlocal cell, wanted, inside
        if ":" in tag:
            tag = tag.rpartition(":")[2]
        if tag == "c":
            cell = attributes
            wanted = "t" if cell.get("t") == "inlineStr" else "v"
        else:
            inside = tag == wanted

    def chars(text):
        if inside:
            texts.append(text)

    def end(tag):
        nonlocal row, inside, place
        inside = False
        if ":" in tag:
            tag = tag.rpartition(":")[2]
        if tag == "c":
            ref = cell.get("r")
            if ref:
                letters = ref.rstrip("0123456789")
                place = columns.get(letters)
                if place is None:
                    place = columns[letters] = _column_index(ref)
            if texts:
                raw = texts[0] if len(texts) == 1 else "".join(texts)
                texts.clear()
                kind = cell.get("t", "n")
                value = strings[int(raw)] if kind == "s" else _cell_value(kind, cell.get("s", "0"), raw, date_styles)
                if value != "":
                    if place >= len(row):
                        row += [None] * (place + 1 - len(row))
                    row[place] = value
            place += 1
        elif tag == "row":
            if row:
                ready.append(row)
            row, place = [], 0

    place = 0
    return _parsed(book, part, _event_parser(start, end, chars), ready)


def workbook_rows(content: bytes, path: str, skip: tuple[str, ...]):
    """Data rows of every sheet not in ``skip``, keyed by raw listing column."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = _shared_strings(book)
        date_styles = _date_styles(book)
        for name, part in _sheet_parts(book):
            if name in skip:
                continue
            rows = _sheet_rows(book, part, strings, date_styles)
            header = next(rows, None)
            if header is None:
                continue
            slots = [(i, HEADER_NAMES.get((h or "").strip())) for i, h in enumerate(header)]
            slots = [(i, c) for i, c in slots if c in FIELDS]
            for n, row in enumerate(rows, start=1):
                rec = dict.fromkeys(FIELDS)
                for i, col in slots:
                    if i < len(row) and rec[col] is None:
                        rec[col] = row[i]
                rec.update(sheet=name, sheet_row=n, workbook=path)
                yield rec


def _read_batches(batches, skip):
    texts = [(c, pa.string()) for c in FIELDS]
    schema = pa.schema([*texts, ("sheet", pa.string()), ("sheet_row", pa.int32()), ("workbook", pa.string())])
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows = workbook_rows(content.as_py(), path.as_py(), skip)
            while out := list(islice(rows, ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(out, schema=schema)


def read_workbook_archive(spark: SparkSession, path: str,
                          skip_sheets: tuple[str, ...] = CONTROL_SHEETS) -> DataFrame:
    """All data rows of the workbooks under ``path``, stacked, one row per sheet row.

    Columns are the raw listing columns (NULL where a sheet lacks them) plus
    ``site`` and ``workbook_date`` from the file name, ``city`` from the sheet
    name, and ``source_file`` naming the day file the sheet was combined from
    (``<date>-<city>-<site>.csv``), so the rows refine exactly like landed day
    files.  ``ingest_seq`` is the sheet's own column when it has one, else the
    row's number within its sheet.  ``workbook``, ``sheet`` and ``sheet_row``
    keep the provenance.
    """
    skip = tuple(skip_sheets)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", True).load(path).select("path", "content"))
    cells = files.mapInArrow(lambda it: _read_batches(it, skip), CELL_SCHEMA)
    site = F.regexp_extract("workbook", WORKBOOK_NAME, 1)
    day = F.regexp_extract("workbook", WORKBOOK_NAME, 2)
    return cells.select(
        *[F.col(c) for c in FIELDS if c != "ingest_seq"],
        site.alias("site"),
        F.col("sheet").alias("city"),
        F.concat_ws("-", day, F.col("sheet"), site).alias("_stem"),
        F.coalesce(F.col("ingest_seq").try_cast("bigint"), F.col("sheet_row").cast("bigint")).alias("ingest_seq"),
        F.try_to_date(day, "yyyy-MM-dd").alias("workbook_date"),
        "workbook", "sheet", "sheet_row",
    ).withColumn("source_file", F.concat(F.col("_stem"), F.lit(".csv"))).drop("_stem")
