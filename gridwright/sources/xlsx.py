"""Cells of .xlsx workbooks that arrive as raw bytes, as rows (workbook, sheet, row, column, text)."""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = "workbook_id long, sheet_index int, sheet_name string, row_idx int, col_idx int, cell string"
MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
BROKEN = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, IndexError, ValueError, EOFError, NotImplementedError)


def _text(element: ElementTree.Element) -> str:
    """A text that stands whole or in formatted runs."""
    parts = [element, *element.findall(f"{MAIN}r")]
    return "".join(t.text or "" for part in parts for t in part.findall(f"{MAIN}t"))


def _column(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    return number - 1


def sheet_cells(content: bytes) -> Iterator[tuple[int, str, int, int, str]]:
    """(sheet_index, sheet_name, row_idx, col_idx, text) of every filled cell; sheets in tab order, all counts from 0.

    Formulas have their stored result, errors their name. Raises one of BROKEN for other files.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        read = lambda name: ElementTree.fromstring(book.read(name))
        strings = [_text(s) for s in read("xl/sharedStrings.xml").findall(f"{MAIN}si")] if "xl/sharedStrings.xml" in book.namelist() else []
        targets = {r.get("Id"): r.get("Target") for r in read("xl/_rels/workbook.xml.rels")}
        for index, sheet in enumerate(read("xl/workbook.xml").iter(f"{MAIN}sheet")):
            target = targets[sheet.get(LINK)]
            row_idx = -1
            for row in read(target.lstrip("/") if target.startswith("/") else f"xl/{target}").iter(f"{MAIN}row"):
                row_idx = int(row.get("r", row_idx + 2)) - 1
                col_idx = -1
                for cell in row.findall(f"{MAIN}c"):
                    place = re.match("[A-Z]+", cell.get("r", ""))
                    col_idx = _column(place[0]) if place else col_idx + 1
                    kind, value, inline = cell.get("t", "n"), cell.find(f"{MAIN}v"), cell.find(f"{MAIN}is")
                    text = _text(inline) if inline is not None else value.text if value is not None else None
                    if text is not None:
                        text = strings[int(text)] if kind == "s" else {"1": "TRUE", "0": "FALSE"}.get(text, text) if kind == "b" else text
                        yield index, sheet.get("name"), row_idx, col_idx, text


def read_workbooks(files: DataFrame, key: str, content: str = "content") -> DataFrame:
    """Cells of all files; one that cannot be read gives a single row with its key and NULLs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["workbook_id", "sheet_index", "sheet_name", "row_idx", "col_idx", "cell"]
        types = [pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.string()]
        for batch in batches:
            for number, data in zip(*(c.to_pylist() for c in batch.columns)):
                try:
                    rows = [(number, *cell) for cell in sheet_cells(data or b"")]
                except BROKEN:
                    rows = [(number, None, None, None, None, None)]
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return files.select(F.col(key).cast("long"), content).mapInArrow(run, CELLS)
