"""Decoding delay workbooks (.xlsx) into typed rental rows.

Spark has no Excel source, so each workbook is decoded inside ``mapInArrow`` with the
standard library (``zipfile`` and an incremental XML parser): the sheet is streamed row by
row and emitted in Arrow batches, so memory stays bounded by one file's bytes plus one batch.
A workbook is a single compressed stream and cannot be split, so parallelism is across files:
they are spread over tasks by path before decoding.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gapwise.config import spread

# Columns of a delay workbook, in their usual order; cells are matched by header name.
SHEET_COLUMNS = (
    ("rental_id", "bigint"),
    ("car_id", "bigint"),
    ("checkin_type", "string"),
    ("state", "string"),
    ("delay_at_checkout_in_minutes", "double"),
    ("previous_ended_rental_id", "bigint"),
    ("time_delta_with_previous_rental_in_minutes", "double"),
)

RAW_RENTAL_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType(), False), T.StructField("row_number", T.LongType(), False)]
    + [
        T.StructField(name, {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}[kind])
        for name, kind in SHEET_COLUMNS
    ]
)

# Decoded rows, or for a file that is set aside one row with only its path and the reason.
JUDGED_RENTAL_SCHEMA = T.StructType(
    [RAW_RENTAL_SCHEMA["path"], T.StructField("row_number", T.LongType())]
    + RAW_RENTAL_SCHEMA.fields[2:]
    + [T.StructField("reason", T.StringType())]
)
UNREADABLE = "unreadable"
MISSING_COLUMN = "missing_column"

_MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d*)")
_BATCH_ROWS = 8192


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text_of(elem: ElementTree.Element) -> str:
    """All text runs of a shared or inline string, joined (phonetic runs excluded)."""
    parts = []
    for node in elem.iter():
        if node.tag == f"{_MAIN_NS}t":
            parts.append(node.text or "")
        elif node.tag == f"{_MAIN_NS}rPh":
            break
    return "".join(parts)


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    try:
        data = book.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ElementTree.fromstring(data)
    return [_text_of(si) for si in root.iter(f"{_MAIN_NS}si")]


def _first_sheet(book: zipfile.ZipFile) -> str:
    """Path inside the package of the workbook's first sheet."""
    try:
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        first = next(workbook.iter(f"{_MAIN_NS}sheet"))
        rel_id = first.get(f"{_REL_NS}id")
        for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else "xl/" + target
    except (KeyError, StopIteration, ElementTree.ParseError):
        pass
    return "xl/worksheets/sheet1.xml"


def _cell_value(cell: ElementTree.Element, shared: list[str]):
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        inline = cell.find(f"{_MAIN_NS}is")
        return _text_of(inline) if inline is not None else None
    v = cell.find(f"{_MAIN_NS}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return v.text == "1"
    if kind in ("str", "e"):
        return v.text
    return ("n", v.text)


def _typed(value, kind: str):
    """A cell value as the column's type; a value that does not fit gives None."""
    if value is None:
        return None
    number = value[1] if isinstance(value, tuple) else None
    try:
        if kind == "string":
            return number if number is not None else (str(value) if not isinstance(value, bool) else None)
        text = number if number is not None else str(value).strip()
        if kind == "double":
            return float(text)
        as_float = float(text)
        if "." in text or "e" in text.lower():
            return int(as_float) if as_float.is_integer() else None
        return int(text)
    except (TypeError, ValueError):
        return None


class MissingColumn(ValueError):
    """A sheet's header lacks a required column."""


def _sheet_rows(path: str, content: bytes, required: Iterable[str] = ()) -> Iterator[tuple]:
    """(path, row_number, *columns) for every row after the header of the first sheet."""
    book = zipfile.ZipFile(io.BytesIO(content))
    shared = _shared_strings(book)
    positions: dict[int, int] = {}
    header_row = None
    sequential = 0
    with book.open(_first_sheet(book)) as sheet:
        for _, elem in ElementTree.iterparse(sheet, events=("end",)):
            if elem.tag != f"{_MAIN_NS}row":
                continue
            cells = {}
            for i, cell in enumerate(elem.iter(f"{_MAIN_NS}c")):
                ref = cell.get("r")
                cells[_column_index(ref) if ref else i] = _cell_value(cell, shared)
            sequential += 1
            row_no = int(elem.get("r") or sequential)
            elem.clear()
            if header_row is None:
                header_row = row_no
                names = {idx: (v[1] if isinstance(v, tuple) else str(v)) for idx, v in cells.items() if v is not None}
                wanted = {name: j for j, (name, _) in enumerate(SHEET_COLUMNS)}
                positions = {idx: wanted[name] for idx, name in names.items() if name in wanted}
                if not set(required) <= set(names.values()):
                    raise MissingColumn(path)
                continue
            values = [None] * len(SHEET_COLUMNS)
            for idx, value in cells.items():
                j = positions.get(idx)
                if j is not None:
                    values[j] = _typed(value, SHEET_COLUMNS[j][1])
            yield (path, row_no - header_row, *values)
    if header_row is None and required:
        raise MissingColumn(path)


def _arrow_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(col, type=f.type) for col, f in zip(columns, schema)], schema=schema)


def _file_batches(path: str, content: bytes, required: Iterable[str], schema: pa.Schema) -> list[pa.RecordBatch]:
    """All rows of one workbook, or one row with the reason why it is set aside."""
    rows = _sheet_rows(path, content or b"", required)
    batches = []
    try:
        while part := [(*row, None) for row in islice(rows, _BATCH_ROWS)]:
            batches.append(_arrow_batch(part, schema))
    except Exception as error:  # whatever is wrong with one file, the others still land
        reason = MISSING_COLUMN if isinstance(error, MissingColumn) else UNREADABLE
        return [_arrow_batch([(path, *[None] * (len(schema) - 2), reason)], schema)]
    return batches


def read_workbooks(landing: DataFrame, required: Iterable[str] = (), parallel: bool = True) -> DataFrame:
    """Rows of every '.xlsx' file of a landing table (path, modification_time, length, content).

    A file that cannot be read, or whose header lacks one of the ``required`` columns, gives a
    single row with its path and a ``reason``; ``reason`` is null in all other rows. With
    ``parallel``, a landing table read as fewer partitions than there are cores is
    hash-partitioned by path first, so that workbooks decode side by side.
    """
    required = tuple(required)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(JUDGED_RENTAL_SCHEMA)
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                yield from _file_batches(path.as_py(), content.as_py(), required, schema)

    files = landing.where(F.col("path").endswith(".xlsx")).select("path", "content")
    if parallel:
        files = spread(files, "path")
    return files.mapInArrow(decoded, JUDGED_RENTAL_SCHEMA)


def landed_rows(judged: DataFrame) -> DataFrame:
    """The rental rows of the files that could be read."""
    return judged.where("reason IS NULL").select(RAW_RENTAL_SCHEMA.names)


def rejected_files(judged: DataFrame) -> DataFrame:
    """(path, reason) of the files set aside."""
    return judged.where("reason IS NOT NULL").select("path", "reason")


def decode_workbooks(landing: DataFrame, parallel: bool = True) -> DataFrame:
    """The rows of every readable workbook of a landing table; broken files are left out."""
    return landed_rows(read_workbooks(landing, parallel=parallel))
