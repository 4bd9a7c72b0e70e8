"""Ingest of the yearly generation workbooks (`.xlsx`) into raw generation lines.

Files are read with Spark's `binaryFile` source; one task decodes one workbook (a
zip archive cannot be split) and parses its sheet some rows at a time, so a large workbook
never sits in memory as cells. The files are listed first and only those of the wanted years are read. A
first pass reads each workbook's header row, found through the sheet layout table; its few
headers are normalised with the same expressions as `header_normalization`. The second pass
picks the columns found that way and emits one row per sheet row, so no cell is shuffled.

Legacy binary `.xls` workbooks are not decoded; convert them to `.xlsx` first.
"""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import sys
import zipfile
from collections.abc import Container, Iterator
from typing import IO
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpanel.constants import MONTH_ABBREVIATIONS, MONTH_COLUMNS
from gridpanel.functions.dates import month_number
from gridpanel.functions.text import is_kept_header, normalize_header
from gridpanel.operators.guards import fail_when

GENERATION_SHEET = "Page 1 Generation and Fuel Data"

LINE_FIELDS = ("plant_id", "plant_state", "aer_fuel_code", *MONTH_COLUMNS, "net_generation_mwh")

CELL_SCHEMA = "path string, sheet_row int, position int, value string"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_CELL, _VALUE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in "cvt")
_SHEET_DATA = re.compile(rb"<((?:[\w.-]+:)?)sheetData(?:\s[^>]*)?(?<!/)>")
_BLOCK_BYTES = 1 << 20
_CELL_REF = re.compile(r"([A-Z]+)([0-9]+)")
_BATCH_CELLS = 50_000
_BATCH_ROWS = 5_000


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _sheet_member(archive: zipfile.ZipFile, sheet: str) -> str:
    """Archive member holding the worksheet named `sheet`."""
    book = ET.fromstring(archive.read("xl/workbook.xml"))
    rid = None
    for s in book.iterfind("m:sheets/m:sheet", _NS):
        if s.get("name") == sheet:
            rid = s.get(f"{{{_NS['r']}}}id")
    if rid is None:
        raise ValueError(f"workbook has no sheet named {sheet!r}")
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iterfind("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    raise ValueError(f"sheet {sheet!r} has no worksheet part")


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    out = []
    with archive.open("xl/sharedStrings.xml") as fh:
        for _, elem in ET.iterparse(fh):
            if elem.tag == f"{{{_NS['m']}}}si":
                out.append("".join(t.text or "" for t in elem.iter(f"{{{_NS['m']}}}t")))
                elem.clear()
    return out


def _sheet_parts(sheet: IO[bytes]) -> Iterator[ET.Element]:
    """The worksheet as a series of small trees, each with some whole rows.

    The XML is cut behind a row's end tag. Where it has comments or CDATA, which could hold
    such a tag as text, the rest is parsed as one tree.
    """
    data, start = b"", None
    while start is None and (block := sheet.read(_BLOCK_BYTES)):
        data += block
        start = _SHEET_DATA.search(data)
    if start is None or b"<!" in data[:start.end()]:
        yield ET.fromstring(data + sheet.read())
        return
    head, data, prefix = data[:start.end()], data[start.end():], start.group(1)
    row_end, tail = b"</" + prefix + b"row>", b"</" + prefix + b"sheetData></" + prefix + b"worksheet>"
    while b"<!" not in data and (block := sheet.read(_BLOCK_BYTES)):
        cut = data.rfind(row_end) + len(row_end)
        if cut >= len(row_end):
            yield ET.fromstring(head + data[:cut] + tail)
            data = data[cut:]
        data += block
    yield ET.fromstring(head + data + sheet.read())


def _cell_text(cell: ET.Element, strings: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        if len(cell) == 1 and len(cell[0]) == 1 and cell[0][0].tag == _TEXT:
            return cell[0][0].text or ""
        return "".join(t.text or "" for t in cell.iter(_TEXT))
    value = cell.find(_VALUE)
    text = None if value is None else value.text
    return strings[int(text)] if text is not None and kind == "s" else text


def workbook_cells(content: bytes, sheet: str, columns: Container[int] | None = None) -> Iterator[tuple[int, int, str]]:
    """(row, column, text) of every non-empty cell of one sheet of an `.xlsx` file,
    or only of those in `columns`."""
    column_of: dict[str, int] = {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        strings = _shared_strings(archive)
        with archive.open(_sheet_member(archive, sheet)) as fh:
            for part in _sheet_parts(fh):
                for cell in part.iter(_CELL):
                    ref = cell.get("r", "")
                    letters = ref.rstrip("0123456789")
                    column = column_of.get(letters)
                    if column is None:
                        if not _CELL_REF.fullmatch(ref):
                            continue
                        column = column_of[letters] = _column_number(letters)
                    if columns is None or column in columns:
                        text = _cell_text(cell, strings)
                        if text is not None:
                            yield int(ref[len(letters):]), column, text


def _decode(batches: Iterator[pd.DataFrame], sheet: str) -> Iterator[pd.DataFrame]:
    """Cells of each file as (path, sheet_row, position, value)."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            rows, cols, values = [], [], []
            for r, c, v in workbook_cells(bytes(content), sheet):
                rows.append(r)
                cols.append(c)
                values.append(v)
                if len(rows) >= _BATCH_CELLS:
                    yield pd.DataFrame({"path": path, "sheet_row": rows, "position": cols, "value": values})
                    rows, cols, values = [], [], []
            if rows:
                yield pd.DataFrame({"path": path, "sheet_row": rows, "position": cols, "value": values})


def _decode_headers(batches: Iterator[pd.DataFrame], sheet: str) -> Iterator[pd.DataFrame]:
    """Cells of each file's header row; the file is not read further."""
    for batch in batches:
        for path, content, header_row in zip(batch["path"], batch["content"], batch["header_row"]):
            cells = itertools.takewhile(lambda cell: cell[0] <= header_row, workbook_cells(bytes(content), sheet))
            found = [(path, c, v) for r, c, v in cells if r == header_row]
            yield pd.DataFrame(found, columns=["path", "position", "header"])


def _decode_lines(batches: Iterator[pd.DataFrame], sheet: str) -> Iterator[pd.DataFrame]:
    """One row of LINE_FIELDS for each sheet row below the header that has any of them."""
    def frame(path: str, rows: list[int], lines: list[list]) -> pd.DataFrame:
        table = pd.DataFrame(lines, columns=list(LINE_FIELDS), dtype=object)
        table.insert(0, "path", path)
        table.insert(1, "sheet_row", rows)
        return table

    for batch in batches:
        for path, content, header_row, fields in zip(*(batch[c] for c in ("path", "content", "header_row", "fields"))):
            field_at = {f["position"]: LINE_FIELDS.index(f["field"]) for f in fields}
            rows, lines = [], []
            for r, c, v in workbook_cells(bytes(content), sheet, field_at):
                if r <= header_row:
                    continue
                if not rows or rows[-1] != r:
                    if len(rows) >= _BATCH_ROWS:
                        yield frame(path, rows, lines)
                        rows, lines = [], []
                    rows.append(r)
                    lines.append([None] * len(LINE_FIELDS))
                lines[-1][field_at[c]] = v
            if rows:
                yield frame(path, rows, lines)


def read_cells(spark: SparkSession, path_glob: str, sheet: str = GENERATION_SHEET) -> DataFrame:
    """Every non-empty cell of sheet `sheet` of the `.xlsx` files matching the glob."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")
    return files.mapInPandas(lambda it: _decode(it, sheet), CELL_SCHEMA)


def _with_year(df: DataFrame) -> DataFrame:
    named = df.withColumn("source_file", F.regexp_extract("path", r"([^/]+)$", 1))
    return named.withColumn(
        "report_year", F.regexp_extract("source_file", r"((?:19|20)[0-9]{2})", 1).cast("int"))


def workbooks_of_years(spark: SparkSession, path_glob: str, first_year: int | None = None,
                       last_year: int | None = None) -> DataFrame:
    """path, source_file, report_year and content of the matching files, only of years
    first_year..last_year by the year in their name. Other files are listed but not read."""
    files = _with_year(spark.read.format("binaryFile").load(path_glob).select("path"))
    wanted = files.filter((F.col("report_year") >= first_year if first_year is not None else F.lit(True))
                          & (F.col("report_year") <= last_year if last_year is not None else F.lit(True)))
    paths = [re.sub(r"([][{}*?,\\])", r"\\\1", r.path) for r in wanted.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], "path string, content binary, source_file string, report_year int")
    return _with_year(spark.read.format("binaryFile").load(paths).select("path", "content"))


def _canonical(name):
    """Output column of a kept, normalised header name."""
    label = F.substring_index(name, "_", -1)
    month = month_number(label)
    month_col = None
    for i, abbr in enumerate(MONTH_ABBREVIATIONS, start=1):
        month_col = (F.when(month == i, F.lit(f"netgen_{abbr}")) if month_col is None
                     else month_col.when(month == i, F.lit(f"netgen_{abbr}")))
    return (F.when(name.startswith("netgen_"), month_col)
            .when(name == "state", F.lit("plant_state"))
            .when(name.contains("aer fuel type code"), F.lit("aer_fuel_code"))
            .when(name.rlike("^net.*gen"), F.lit("net_generation_mwh"))
            .when(name == "plant id", F.lit("plant_id")))


def _line_columns(headers: DataFrame) -> DataFrame:
    """Per workbook the position of each line field; two headers for one field fail the job."""
    named = headers.withColumn("column_name", normalize_header("header"))
    kept = named.filter(is_kept_header("column_name") | (F.col("column_name") == "plant id")).select(
        "path", "position", _canonical(F.col("column_name")).alias("field")).filter(F.col("field").isNotNull())
    found = kept.groupBy("path").agg(F.collect_list(F.struct("position", "field")).alias("fields"),
                                     F.count_distinct("field").alias("distinct"))
    twice = F.when(F.size("fields") > F.col("distinct"), F.concat(F.lit("two columns for one field in "), "path"))
    return fail_when(found, twice).select("path", "fields")


def ingest_workbooks(spark: SparkSession, path_glob: str, layouts: DataFrame,
                     sheet: str = GENERATION_SHEET, first_year: int | None = None,
                     last_year: int | None = None) -> DataFrame:
    """Raw generation lines of the `.xlsx` workbooks matching `path_glob`, optionally
    only those of report years first_year..last_year.

    The header row of each file is its report year's row in `layouts`; a file whose year has
    no layout fails the job. Columns: source_file, report_year, sheet_row, plant_id,
    plant_state, aer_fuel_code, the twelve month texts and net_generation_mwh.
    """
    # The decoder uses only the standard library and pandas; shipping it with the task
    # lets executors run it without this package on their Python path.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = workbooks_of_years(spark, path_glob, first_year, last_year)
    header_rows = layouts.select("report_year", "header_row").distinct()
    located = files.join(F.broadcast(header_rows), "report_year", "left")
    checked = fail_when(located, F.when(F.col("header_row").isNull(), F.concat(F.lit("no sheet layout for "), "source_file")))
    headers = checked.select("path", "content", "header_row").mapInPandas(
        lambda it: _decode_headers(it, sheet), "path string, position int, header string")
    # One small row per workbook; the other side holds the files themselves.
    lines = checked.join(F.broadcast(_line_columns(headers)), "path").select(
        "path", "content", "header_row", "fields").mapInPandas(
        lambda it: _decode_lines(it, sheet), f"path string, sheet_row int, {', '.join(f'{f} string' for f in LINE_FIELDS)}")
    numbers = {"plant_id": F.col("plant_id").cast("long"), "net_generation_mwh": F.col("net_generation_mwh").cast("double")}
    return _with_year(lines).withColumns(numbers).select("source_file", "report_year", "sheet_row", *LINE_FIELDS)
