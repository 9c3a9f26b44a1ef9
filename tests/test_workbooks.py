"""The XLSX reader on a small workbook written here (made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import types as T

from salescope.sources.workbooks import _decoder, read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _sheet(rows: str) -> str:
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{rows}</sheetData></worksheet>'


def _write(path: str) -> None:
    other = _sheet('<row r="1"><c r="A1" t="inlineStr"><is><t>code</t></is></c></row>'
                   '<row r="2"><c r="A2" t="inlineStr"><is><t>WRONG</t></is></c></row>')
    # Title on row 1, header on row 2, data from row 3; row 5 is empty, C4 is missing.
    data = _sheet(
        '<row r="1"><c r="A1" t="inlineStr"><is><t>Monthly sheet</t></is></c></row>'
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c>'
        '<c r="C2" t="inlineStr"><is><t>amount</t></is></c><c r="D2" t="inlineStr"><is><t>when</t></is></c></row>'
        '<row r="3"><c r="A3" t="s"><v>2</v></c><c r="B3"><v>7</v></c><c r="C3"><v>1234.5</v></c>'
        '<c r="D3" s="1"><v>45553</v></c></row>'
        '<row r="4"><c r="A4" t="inlineStr"><is><t>ES000002</t></is></c><c r="B4"><v>-2</v></c>'
        '<c r="D4" s="1"><v>45554</v></c></row>'
        '<row r="5"></row>'
    )
    shared = (f'<?xml version="1.0" encoding="UTF-8"?><sst {NS}><si><t>code</t></si><si><t>units</t></si>'
              '<si><t>ES000001</t></si></sst>')
    workbook = (f'<?xml version="1.0" encoding="UTF-8"?><workbook {NS} xmlns:r="{REL}"><sheets>'
                '<sheet name="Otra" sheetId="1" r:id="rId1"/><sheet name="Datos" sheetId="2" r:id="rId2"/>'
                '</sheets></workbook>')
    rels = ('<?xml version="1.0" encoding="UTF-8"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="rId2" Type="{REL}/worksheet" Target="worksheets/sheet2.xml"/>'
            '</Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", shared)
        z.writestr("xl/worksheets/sheet1.xml", other)
        z.writestr("xl/worksheets/sheet2.xml", data)


def test_reads_named_sheet_with_header_row(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "books")
    os.makedirs(folder)
    _write(os.path.join(folder, "objetivos_2024_09.xlsx"))
    _write(os.path.join(folder, "objetivos_2024_10.xlsx"))
    schema = T.StructType([
        T.StructField("code", T.StringType()), T.StructField("units", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 2)), T.StructField("when", T.DateType()),
        T.StructField("missing", T.StringType()),
        T.StructField("src_file", T.StringType()), T.StructField("src_row", T.LongType()),
    ])
    got = sorted(tuple(r) for r in read_workbooks(spark, folder, schema, "Datos", header_row=2).collect())
    expected = []
    for f in ("objetivos_2024_09.xlsx", "objetivos_2024_10.xlsx"):
        expected += [
            ("ES000001", 7, Decimal("1234.50"), dt.date(2024, 9, 18), None, f, 3),
            ("ES000002", -2, None, dt.date(2024, 9, 19), None, f, 4),
        ]
    assert got == sorted(expected)


def test_a_long_sheet_is_passed_on_in_parts(tmp_path):
    path = tmp_path / "long.xlsx"
    _write(str(path))
    with zipfile.ZipFile(path) as z:
        parts = {name: z.read(name) for name in z.namelist()}
    rows = "".join(f'<row r="{r}"><c r="B{r}"><v>{r}</v></c></row>' for r in range(3, 25_003))
    header = '<row r="2"><c r="B2" t="inlineStr"><is><t>units</t></is></c></row>'
    parts["xl/worksheets/sheet2.xml"] = _sheet(header + rows).encode()
    with zipfile.ZipFile(path, "w") as z:
        for name, data in parts.items():
            z.writestr(name, data)
    files = pa.RecordBatch.from_pydict({"path": [str(path)], "content": [path.read_bytes()]})
    found = list(_decoder("Datos", 2, ["units"])(iter([files])))
    assert [len(x) for x in found] == [10_000, 10_000, 5_000]
    assert [int(x) for part in found for x in part.column("units").to_pylist()] == list(range(3, 25_003))
