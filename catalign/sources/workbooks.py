"""Reading a folder of ``.xlsx`` workbooks as text rows.

Workbooks cannot be split, so parallelism is across files: Spark lists and
loads the files (``binaryFile``), and each task unzips its workbooks and
streams the chosen sheet's XML. Every workbook is loaded once: its rows go to a
scratch table by header, and the columns are found there, so only their names reach
the driver. Values are the text stored in the cells (shared or inline strings, or
the raw number text); absent and empty cells and missing-value tokens are NULL.
Headers are used exactly, padding included.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalign.functions.values import MISSING_TOKENS
from catalign.session import scratch_path

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
# How workbooks store a character that XML can't hold or would change.
_ESCAPED = re.compile("_x([0-9A-Fa-f]{4})_")
ROWS_AT_ONCE = 4096
PIECE_BYTES = 1 << 16
ROW, CELL, INLINE, TEXT, VALUE = (f"{NS[1:]}{tag}" for tag in ("row", "c", "is", "t", "v"))


def column_index(letters: str) -> int:
    """0-based column index of spreadsheet column letters (``A`` -> 0)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return _unescaped("".join(t.text or "" for t in node.iter(f"{NS}t")))


def _unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m[1], 16)), text) if "_x" in text else text


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{NS}si")]


def _sheet_path(zf: zipfile.ZipFile, sheet: str | int | None) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = list(wb.iter(f"{NS}sheet"))
    if not sheets:
        raise ValueError("workbook has no sheets")
    if sheet is None:
        chosen = sheets[0]
    elif isinstance(sheet, int):
        chosen = sheets[sheet]
    else:
        matches = [s for s in sheets if s.get("name") == sheet]
        if not matches:
            raise ValueError(f"no sheet named {sheet!r}")
        chosen = matches[0]
    rid = chosen.get(f"{REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{PKG_REL_NS}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("sheet relationship not found")


def iter_sheet_rows(data: bytes, sheet: str | int | None = None) -> Iterator[tuple[int, dict[int, str]]]:
    """(1-based row number, {column index: cell text}) for every row element.

    The sheet is unzipped and parsed piece by piece, so only a few rows are in memory.
    """
    zf = zipfile.ZipFile(io.BytesIO(data))
    rows = _SheetRows(_shared_strings(zf))
    with zf.open(_sheet_path(zf, sheet)) as fh:
        while piece := fh.read(PIECE_BYTES):
            yield from rows.feed(piece)
    yield from rows.feed(b"", last=True)


class _SheetRows:
    """Gathers rows from the XML of a sheet as it is parsed."""

    def __init__(self, shared: list[str]):
        self.shared, self.done = shared, []
        self.row_no, self.column, self.cells = 0, -1, {}
        self.kind, self.text_tag, self.inline, self.parts, self.reading = None, "", False, [], False
        self.columns: dict[str, int] = {}
        self.parser = expat.ParserCreate(namespace_separator="}")
        self.parser.buffer_text = True
        self.parser.StartElementHandler, self.parser.EndElementHandler = self.start, self.end
        self.parser.CharacterDataHandler = self.text

    def feed(self, piece: bytes, last: bool = False) -> list[tuple[int, dict[int, str]]]:
        """The rows that end in this piece."""
        self.done = []
        self.parser.Parse(piece, last)
        return self.done

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == CELL:
            letters = (ref := attributes.get("r", "")).rstrip("0123456789")
            at = self.columns.get(letters) if letters != ref else None
            if at is None and _CELL_REF.match(ref):
                at = self.columns[letters] = column_index(letters)
            self.column = self.column + 1 if at is None else at
            self.kind, self.inline, self.parts = attributes.get("t"), False, []
            self.text_tag = TEXT if self.kind == "inlineStr" else VALUE
        elif tag == self.text_tag:
            self.reading = True
        elif tag == INLINE:
            self.inline = True
        elif tag == ROW:
            self.row_no = int(attributes.get("r", self.row_no + 1))
            self.column, self.cells = -1, {}

    def text(self, text: str) -> None:
        if self.reading:
            self.parts.append(text)

    def end(self, tag: str) -> None:
        if tag == self.text_tag:
            self.reading = False
        elif tag == CELL:
            value = "".join(self.parts)
            if self.kind == "inlineStr":
                if self.inline:
                    self.cells[self.column] = _unescaped(value)
            elif value:
                self.cells[self.column] = self.shared[int(value)] if self.kind == "s" else value
            self.text_tag = ""
        elif tag == ROW:
            self.done.append((self.row_no, self.cells))


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def read_workbook_records(spark: SparkSession, folder: str | list[str], sheet: str | int | None = None,
                          header_row: int = 1, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """One row per sheet row below ``header_row`` (1-based) with at least one
    non-empty cell: ``archivo_origen``, ``fila_hoja``, then one text column per
    header cell (first-seen order across workbooks). ``folder`` may also be a list of files."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xXmM]")
             .option("recursiveFileLookup", "true").load(folder).select("path", "content"))
    missing = set(tokens) | {""}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                name, content = _name(batch.column(0)[i].as_py()), batch.column(1)[i].as_py()
                head: dict[int, str] = {}
                some: list[tuple[int | None, list[tuple[str, str | None]]]] = []
                for row_no, cells in iter_sheet_rows(content, sheet):
                    if row_no == header_row:
                        head = cells
                        some.append((None, [(h, str(at)) for h, at in {h: at for at, h in reversed(cells.items())}.items()]))
                    elif row_no > header_row and (values := {head[at]: v for at, v in cells.items() if at in head and v != ""}):
                        some.append((row_no, [(h, None if v in missing else v) for h, v in values.items()]))
                    if len(some) == ROWS_AT_ONCE:
                        yield _record_batch(name, some)
                        some = []
                yield _record_batch(name, some)

    path = scratch_path(spark, "workbooks")
    files.mapInArrow(rows, "archivo_origen string, fila_hoja bigint, celdas map<string,string>").write.parquet(path)
    stored = spark.read.parquet(path)
    heads = stored.filter("fila_hoja is null").select("archivo_origen", F.explode("celdas").alias("columna", "lugar"))
    first = F.min(F.struct("archivo_origen", F.col("lugar").cast("int"))).alias("primero")
    names = [r.columna for r in heads.groupBy("columna").agg(first).orderBy("primero").collect()]
    return stored.filter("fila_hoja is not null").select(
        "archivo_origen", "fila_hoja",
        *(F.element_at("celdas", F.lit(c)).alias(c) for c in names if c not in ("archivo_origen", "fila_hoja")))


def _record_batch(name: str, rows: list[tuple[int | None, list[tuple[str, str | None]]]]) -> pa.RecordBatch:
    cells = pa.array([c for _, c in rows], pa.map_(pa.string(), pa.string()))
    return pa.record_batch([pa.array([name] * len(rows), pa.string()), pa.array([n for n, _ in rows], pa.int64()), cells],
                           ["archivo_origen", "fila_hoja", "celdas"])
