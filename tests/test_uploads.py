"""Per-file upload reading: headers, encodings, CSV records, workbooks."""

import datetime
import io
import tracemalloc
import zipfile

import pytest

from tabsight.operators.joins import lookup_join


MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
STRINGS = "<si><t>Place</t></si><si><r><t>Inco</t></r><r><t>me</t></r></si>"


def workbook(rows, strings=STRINGS):
    """A made-up workbook whose first sheet, listed second in its package, has the given rows."""
    relations = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f'<workbook {MAIN} {relations}><sheets><sheet name="One" sheetId="1" r:id="b"/><sheet name="Two" sheetId="2" r:id="a"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                                 '<Relationship Id="a" Target="worksheets/second.xml"/><Relationship Id="b" Target="worksheets/first.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{strings}</sst>")
        z.writestr("xl/worksheets/first.xml", f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>")
        z.writestr("xl/worksheets/second.xml", f"<worksheet {MAIN}><sheetData/></worksheet>")
    return buf.getvalue()


HEADER = '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'


def test_salted_joins_keep_every_row(spark):
    big = spark.createDataFrame([(i % 3, i) for i in range(500)], "k long, v long").repartition(7)
    small = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c")], "k long, w string")
    plain = sorted(tuple(r) for r in big.join(small, "k").select("k", "v", "w").collect())
    assert sorted(tuple(r) for r in lookup_join(big, small, ["k"], max_broadcast_rows=0).select("k", "v", "w").collect()) == plain
