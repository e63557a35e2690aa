"""The ``xlsx`` data source: writing a table as workbooks, one or more per task.

``register_workbooks`` makes ``df.write.format("xlsx")`` work in a session. Each task
streams its rows into a workbook of one sheet (a header row of the column names,
then the data rows as inline strings; NULL is an empty cell) and rolls over to a new
workbook at the sheet row limit. A table without rows gives one workbook with only
the header. Characters that XML can't hold or would change are written the way
spreadsheets do, as ``_x000D_``, so text comes back exactly.

Tasks write to a folder of the job's own. When all are done, the workbooks of the
attempts that succeeded move to their place, and the job's folder goes; when the job
fails it goes too, so neither a retry nor a failure leaves anything. The target may
be on any file system that both Hadoop and Arrow know by its scheme; another fails.
"""

from __future__ import annotations

import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from xml.sax.saxutils import escape

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from catalign.sources.filesystem import hadoop_fs

SHEET_ROW_LIMIT = 1_048_576
MAX_DATA_ROWS = SHEET_ROW_LIMIT - 1

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
_WB_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>')


def _workbook_xml(sheet: str) -> str:
    return ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<sheets><sheet name="{escape(sheet, {chr(34): "&quot;"})}" sheetId="1" r:id="rId1"/>'
            '</sheets></workbook>')


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


# Control characters, carriage returns (XML turns them into line feeds), and text that looks like their escape.
_UNSAFE = re.compile("[\x00-\x08\x0B-\x1F\uFFFE\uFFFF]|_(?=x[0-9A-Fa-f]{4}_)")


def _cell(ref: str, value: str) -> str:
    text = escape(_UNSAFE.sub(lambda m: f"_x{ord(m[0]):04X}_", value))
    space = ' xml:space="preserve"' if value != value.strip() or "\n" in value else ""
    return f'<c r="{ref}" t="inlineStr"><is><t{space}>{text}</t></is></c>'


def _row(row_no: int, values: list, letters: list[str]) -> str:
    cells = "".join(_cell(f"{letters[i]}{row_no}", str(v))
                    for i, v in enumerate(values) if v is not None)
    return f'<row r="{row_no}">{cells}</row>'


class _Book:
    def __init__(self, fs: FileSystem, path: str, sheet: str, header: list[str]):
        self.out = fs.open_output_stream(path)
        self.zf = zipfile.ZipFile(self.out, "w", zipfile.ZIP_DEFLATED)
        self.zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self.zf.writestr("_rels/.rels", _ROOT_RELS)
        self.zf.writestr("xl/workbook.xml", _workbook_xml(sheet))
        self.zf.writestr("xl/_rels/workbook.xml.rels", _WB_RELS)
        self.fh = self.zf.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self.letters = [_col_letters(i) for i in range(len(header))]
        self._w('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                '<sheetData>')
        self._w(_row(1, header, self.letters))
        self.rows = 0

    def _w(self, s: str) -> None:
        self.fh.write(s.encode("utf-8"))

    def add(self, values: list) -> None:
        self.rows += 1
        self._w(_row(self.rows + 1, values, self.letters))

    def close(self) -> None:
        self._w("</sheetData></worksheet>")
        self.fh.close()
        self.zf.close()
        self.out.close()


@dataclass
class _Written(WriterCommitMessage):
    books: list[tuple[str, int]]


class WorkbookWriter(DataSourceArrowWriter):
    """Writes the workbooks of one job; see the module's docstring."""

    def __init__(self, folder: str, header: list[str], sheet: str, max_rows: int, prefix: str, index: str, overwrite: bool):
        self.folder, self.header, self.sheet = folder, header, sheet
        self.max_rows, self.prefix, self.index = max_rows, prefix, index
        if overwrite:
            raise ValueError("workbooks are added to a folder; use mode('append')")
        self.job = f"{folder.rstrip('/')}/_{uuid.uuid4().hex}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> _Written:
        fs, root = FileSystem.from_uri(self.job)
        task = TaskContext.get()
        book, done = None, []
        fs.create_dir(root)
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            for values in zip(*columns, strict=True):
                if book is None:
                    name = f"{self.prefix}-{task.partitionId():05d}-{len(done):03d}.{task.taskAttemptId()}"
                    book = _Book(fs, f"{root}/{name}", self.sheet, self.header)
                book.add(list(values))
                if book.rows >= self.max_rows:
                    book.close()
                    done.append((name, book.rows))
                    book = None
        if book is not None:
            book.close()
            done.append((name, book.rows))
        return _Written(done)

    def commit(self, messages: list[_Written | None]) -> None:
        fs, root = FileSystem.from_uri(self.job)
        target = root.rsplit("/", 1)[0]
        books = [b for m in messages if m for b in m.books]
        if not books:
            fs.create_dir(root)
            _Book(fs, f"{root}/{self.prefix}-00000-000.0", self.sheet, self.header).close()
            books = [(f"{self.prefix}-00000-000.0", 0)]
        names = [(draft, f"{draft.rsplit('.', 1)[0]}.xlsx", rows) for draft, rows in books]
        taken = {f.base_name for f in fs.get_file_info(FileSelector(target))}
        if clash := taken.intersection(n for _, n, _ in names):
            self._clear()
            raise FileExistsError(f"{self.folder}/{min(clash)}")
        for draft, name, _ in names:
            fs.move(f"{root}/{draft}", f"{target}/{name}")
        if self.index:
            with fs.open_output_stream(f"{target}/{self.index}") as out:
                out.write(json.dumps([[name, rows] for _, name, rows in names]).encode())
        self._clear()

    def abort(self, messages: list[_Written | None]) -> None:
        self._clear()

    def _clear(self) -> None:
        """Remove the job's own folder, with what failed attempts have left."""
        fs, root = FileSystem.from_uri(self.job)
        fs.create_dir(root)
        fs.delete_dir(root)


class WorkbookSource(DataSource):
    """``df.write.format("xlsx").mode("append").save(folder)``, with the options ``sheet``,
    ``max_rows`` (data rows a workbook) and ``prefix`` (of the file names)."""

    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def writer(self, schema: StructType, overwrite: bool) -> WorkbookWriter:
        get = self.options.get
        return WorkbookWriter(get("path"), schema.names, get("sheet", "datos_completos"),
                              int(get("max_rows", MAX_DATA_ROWS)), get("prefix", "parte"), get("index", ""), overwrite)


def register_workbooks(spark: SparkSession) -> None:
    """Make the ``xlsx`` format known to a session."""
    spark.dataSource.register(WorkbookSource)


def write_workbooks(df: DataFrame, folder: str, sheet: str = "datos_completos",
                    max_rows: int = MAX_DATA_ROWS, prefix: str = "parte") -> DataFrame:
    """Write ``df`` as workbooks under ``folder``; returns ``archivo, registros``
    per workbook (the counts add up to the input rows). The files exist on return."""
    spark = df.sparkSession
    register_workbooks(spark)
    store, path, jvm = hadoop_fs(spark, folder)
    store.mkdirs(path)
    target = store.makeQualified(path).toString()
    target = "file://" + target.removeprefix("file:") if target.startswith("file:/") and not target.startswith("file://") else target
    index = f"_{uuid.uuid4().hex}.json"
    (df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
     .write.format("xlsx").mode("append").option("sheet", sheet).option("max_rows", max_rows)
     .option("prefix", prefix).option("index", index).save(target))
    listed = jvm.org.apache.hadoop.fs.Path(path, index)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(store.open(listed), "UTF-8"))
    try:
        books = json.loads(reader.readLine())
    finally:
        reader.close()
    store.delete(listed, False)
    return spark.createDataFrame([tuple(b) for b in books], "archivo string, registros bigint")
