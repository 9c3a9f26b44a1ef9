"""Bulk reading of XLSX workbooks.

Spark has no spreadsheet source, so workbooks are read as binary files and
decoded on the executors by ``mapInArrow``: each task opens its workbooks
with the standard ``zipfile`` and ``xml`` modules, finds the sheet by name,
and emits one row per non-empty data row with the cell texts, the file name
and the sheet row number.  A workbook cannot be split, so parallelism is
across files.  Typing to the declared schema then happens in Spark
expressions (dates and timestamps arrive as spreadsheet day serials).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The spreadsheet day serial 0 (serials count days from this date).
SERIAL_EPOCH = dt.date(1899, 12, 30)
# Rows of a sheet that are passed on at once.
ROWS = 10_000


def _decoder(sheet: str, header_row: int, columns: list[str]):
    """Build the per-partition decoder (shipped to executors by value).

    A sheet is parsed as it is unpacked and passed on in parts, so a task never
    holds all cells of a workbook.
    """

    def decode(batches):
        import posixpath
        import xml.etree.ElementTree as ET
        import zipfile

        import pyarrow as pa

        main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
        relation = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
        package = "{http://schemas.openxmlformats.org/package/2006/relationships}"
        row_tag, value_tag, text_tag = f"{main}row", f"{main}v", f"{main}t"

        def cell_text(c, shared):
            t = c.get("t")
            if t == "inlineStr":
                return "".join([x.text or "" for x in c.iter(text_tag)])
            v = c.find(value_tag)
            if v is None or v.text is None:
                return None
            if t == "s":
                return shared[int(v.text)]
            if t == "b":
                return "true" if v.text == "1" else "false"
            return v.text

        def sheet_part(z, path):
            rid = None
            for s in ET.fromstring(z.read("xl/workbook.xml")).iter(f"{main}sheet"):
                if s.get("name") == sheet:
                    rid = s.get(relation)
            if rid is None:
                raise ValueError(f"{path} has no sheet {sheet!r}")
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            target = next(r.get("Target") for r in rels.iter(f"{package}Relationship") if r.get("Id") == rid)
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)

        def table(rows, numbers, file_name):
            cells = zip(*rows) if columns else ()
            return pa.RecordBatch.from_arrays(
                [*(pa.array(x, pa.string()) for x in cells),
                 pa.array([file_name] * len(rows), pa.string()), pa.array(numbers, pa.int64())],
                names=[*columns, "src_file", "src_row"],
            )

        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                path = path.as_py()
                file_name = posixpath.basename(path)
                z = zipfile.ZipFile(pa.BufferReader(content.as_buffer()))
                part = sheet_part(z, path)
                shared = []
                if "xl/sharedStrings.xml" in z.namelist():
                    for si in ET.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{main}si"):
                        shared.append("".join(x.text or "" for x in si.iter(text_tag)))
                place: dict[str, int] = {}  # column letters to the place among the wanted columns
                rows, numbers = [], []
                for _, row in ET.iterparse(z.open(part)):
                    if row.tag != row_tag:
                        continue
                    r = int(row.get("r"))
                    if r == header_row:
                        named = {cell_text(c, shared): c.get("r").rstrip("0123456789") for c in row}
                        place = {named[name]: i for i, name in enumerate(columns) if name in named}
                    elif r > header_row:
                        values, filled = [None] * len(columns), False
                        for c in row:
                            text = cell_text(c, shared)
                            if text is None:
                                continue
                            filled = True
                            i = place.get(c.get("r").rstrip("0123456789"))
                            if i is not None:
                                values[i] = text
                        if filled:
                            rows.append(values)
                            numbers.append(r)
                        if len(rows) == ROWS:
                            yield table(rows, numbers, file_name)
                            rows, numbers = [], []
                    row.clear()
                if rows:
                    yield table(rows, numbers, file_name)

    return decode


def _typed(name: str, dtype: T.DataType) -> Column:
    raw = F.trim(F.col(name))
    serial = raw.try_cast(T.DecimalType(38, 18))
    if isinstance(dtype, T.DateType):
        days = F.floor(serial).cast("int")
        return F.coalesce(F.date_add(F.lit(SERIAL_EPOCH), days), F.try_to_date(raw)).alias(name)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        micros = F.round(serial * F.lit(86_400_000_000), 0).cast("bigint")
        base = F.lit(dt.datetime.combine(SERIAL_EPOCH, dt.time())).cast(T.TimestampNTZType())
        ts = F.timestamp_add("MICROSECOND", micros, base)
        return F.coalesce(ts, raw.try_cast(T.TimestampNTZType())).cast(dtype).alias(name)
    if isinstance(dtype, T.StringType):
        return F.col(name).alias(name)
    return raw.try_cast(dtype).alias(name)


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, sheet: str,
                   header_row: int = 1, glob: str = "*.xlsx") -> DataFrame:
    """All workbooks under ``path`` as one typed table with src_file and src_row.

    ``schema`` names and types the wanted columns (looked up by the header
    cells of ``header_row``); missing columns come back NULL.
    """
    columns = [f.name for f in schema.fields if f.name not in ("src_file", "src_row")]
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true").load(path)
        .select("path", "content")
    )
    # with a number given, small workbooks are not put together again into a few long tasks
    files = files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    raw_schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in columns]
        + [T.StructField("src_file", T.StringType()), T.StructField("src_row", T.LongType())]
    )
    raw = files.mapInArrow(_decoder(sheet, header_row, columns), raw_schema)
    types = {f.name: f.dataType for f in schema.fields}
    return raw.select(*[_typed(c, types[c]) for c in columns], "src_file", "src_row")
