"""Rows of XLSX workbooks, decoded on the executors.

A workbook is a zip archive of XML parts: ``xl/workbook.xml`` names the sheets,
``xl/_rels/workbook.xml.rels`` maps them to ``xl/worksheets/*.xml`` and
``xl/sharedStrings.xml`` holds the shared texts.  ``read_workbooks`` lists the
files with Spark's ``binaryFile`` source and decodes each one inside
``mapInPandas`` with the standard library only, emitting one row per sheet row
``(workbook, sheet, row_num, cells)``: the same shape as a landed table of
decoded sheet rows.  A workbook cannot be split, so parallelism comes from the
number of files; a file or sheet that cannot be decoded yields one error row
instead of stopping the job.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
#: Rows that a sheet can have.
MAX_ROWS = 1 << 20

SCAN_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_num", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("reason", T.StringType()),
    T.StructField("error", T.StringType()),
])


def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters (``A`` is 0, ``AA`` is 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


class Unreadable(Exception):
    """A workbook or sheet that cannot be decoded, with a short ``reason``."""

    def __init__(self, reason: str, message: object):
        super().__init__(f"{message!r}" if isinstance(message, Exception) else str(message))
        self.reason = reason


def _unpack(zf: zipfile.ZipFile, part: str, missing: str, damaged: str) -> bytes:
    if part not in zf.namelist():
        raise Unreadable(missing, f"{part} is not in the archive")
    try:
        data = zf.read(part)
    except Exception as exc:  # the archive may be damaged in any way
        raise Unreadable(damaged, exc) from exc
    if len(data) != zf.getinfo(part).file_size:
        raise Unreadable(damaged, f"{part} has {len(data)} bytes, not {zf.getinfo(part).file_size}")
    return data


def _parse(data: bytes, reason: str) -> ET.Element:
    try:
        return ET.fromstring(data)
    except (ET.ParseError, LookupError, ValueError) as exc:  # the last two: an encoding that is not known
        raise Unreadable(reason, exc) from exc


def _shared_text(shared: list[str], index: str) -> str:
    if not index.strip().isdecimal() or int(index) >= len(shared):
        raise Unreadable("bad_string", f"shared string {index} of {len(shared)}")
    return shared[int(index)]


def _open_workbook(data: bytes) -> tuple[zipfile.ZipFile, list[str], list[tuple[str, str | None]]]:
    """The archive, its shared strings, and the name and part of every listed sheet."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
    except Exception as exc:  # any bytes may arrive under the name of a workbook
        raise Unreadable("archive", exc) from exc

    def root(part: str) -> ET.Element:
        return _parse(_unpack(zf, part, "workbook", "workbook"), "workbook")

    book, rels = root("xl/workbook.xml"), {}
    for rel in root("xl/_rels/workbook.xml.rels").findall("pr:Relationship", _NS):
        target = rel.get("Target", "").lstrip("/")
        rels[rel.get("Id")] = target if target.startswith("xl/") else "xl/" + target
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text(si) for si in root("xl/sharedStrings.xml").findall("m:si", _NS)]
    return zf, shared, [(sh.get("name"), rels.get(sh.get(_REL_ID))) for sh in book.findall("m:sheets/m:sheet", _NS)]


def _row_position(number: str | None, expected: int) -> int:
    """The 0-based position of a row with the given number; rows must come in order."""
    if not number:
        return expected
    if not re.fullmatch("[0-9]{1,7}", number) or not expected < int(number) <= MAX_ROWS:
        raise Unreadable("bad_row", f"row number {number!r} after {expected} rows")
    return int(number) - 1


def _sheet_rows(zf: zipfile.ZipFile, part: str | None, shared: list[str]) -> Iterator[tuple[int, list]]:
    root = _parse(_unpack(zf, part or "the sheet's part", "missing_part", "damaged_part"), "bad_xml")
    expected = 0
    for row in root.findall("m:sheetData/m:row", _NS):
        row_num = _row_position(row.get("r"), expected)
        while expected < row_num:
            yield expected, []
            expected += 1
        cells: dict[int, str | None] = {}
        next_col = 0
        for c in row.findall("m:c", _NS):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = column_index(m.group(1)) if m else next_col
            next_col = col + 1
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "s":
                value = _shared_text(shared, v.text) if v is not None and v.text else None
            elif kind == "inlineStr":
                is_node = c.find("m:is", _NS)
                value = _text(is_node) if is_node is not None else None
            elif kind == "b":
                value = None if v is None else ("TRUE" if v.text == "1" else "FALSE")
            else:
                value = v.text if v is not None else None
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        yield row_num, [cells.get(i) for i in range(width)]
        expected = row_num + 1


def decode_workbook(data: bytes, sheet_pattern: str | None = None) -> Iterator[tuple[str, int, list]]:
    """Yield ``(sheet, row_num, cells)`` for every row of every (matching) sheet.

    Rows absent from the sheet XML between present ones are emitted as empty
    lists, so ``row_num`` is the 0-based grid row.  Cell texts are the shared
    or inline string, the number as written, or ``TRUE``/``FALSE``; absent
    cells inside a row are NULL.  Raises ``Unreadable`` at the first fault.
    """
    zf, shared, sheets = _open_workbook(data)
    for name, part in sheets:
        if sheet_pattern is None or re.search(sheet_pattern, name or ""):
            for row_num, cells in _sheet_rows(zf, part, shared):
                yield name, row_num, cells


def scan_workbooks(files: DataFrame, sheet_pattern: str | None = None, keep: tuple[str, ...] = (),
                   errors_only: bool = False) -> DataFrame:
    """Decode a ``(path, content)`` table of workbook files into sheet rows.

    A file or sheet that cannot be read gives one row with ``reason`` and
    ``error`` instead; all other sheets are still read.  A sheet without rows
    gives one row without a ``row_num``.  ``keep`` names columns of ``files`` to
    copy; ``errors_only`` leaves sound sheets out.
    """
    schema = T.StructType([files.schema[k] for k in keep] + SCAN_SCHEMA.fields)

    def decoded(path: str, content: bytes) -> Iterator[list[tuple]]:
        try:
            zf, shared, sheets = _open_workbook(bytes(content or b""))
        except Unreadable as exc:
            yield [(path, None, None, None, exc.reason, str(exc))]
            return
        for name, part in sheets:
            if sheet_pattern is None or re.search(sheet_pattern, name or ""):
                try:
                    rows = [(path, name, n, cells, None, None) for n, cells in _sheet_rows(zf, part, shared)]
                    yield [] if errors_only else rows or [(path, name, None, None, None, None)]
                except Unreadable as exc:
                    yield [(path, name, None, None, exc.reason, str(exc))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content, *more in zip(*(batch[c] for c in ("path", "content", *keep))):
                for rows in decoded(path, content):
                    if rows:
                        yield pd.DataFrame([(*more, *r) for r in rows], columns=schema.names, dtype=object)

    return files.select("path", "content", *keep).mapInPandas(run, schema)


def read_workbooks(spark: SparkSession, root: str, sheet_pattern: str | None = None,
                   skip_rows: int = 0) -> tuple[DataFrame, DataFrame]:
    """Sheet rows of every ``*.xlsx`` below ``root`` and the files that failed to decode.

    ``workbook`` is the file path relative to ``root``.  Rows before
    ``skip_rows`` (banner rows) are left out; ``row_num`` keeps the grid row.
    Returns ``(rows, errors)``.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(root))
    scanned = scan_workbooks(files, sheet_pattern)
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(prefix.split("://")[-1]), "")
    rows = scanned.where(F.col("error").isNull() & (F.col("row_num") >= skip_rows)).select(
        rel.alias("workbook"), "sheet", "row_num", "cells")
    errors = scanned.where(F.col("error").isNotNull()).select(
        rel.alias("workbook"), "sheet", "reason", "error")
    return rows, errors
