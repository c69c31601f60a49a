"""Workbooks that cannot be read are reported; everything else is still decoded."""

import io
import zipfile

from sheaf.plans.deliveries import excel_sheet_scan
from sheaf.sources.xlsx import decode_workbook, read_workbooks, scan_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
GOOD = f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1"><v>2.5</v></c></row></sheetData></worksheet>'


def workbook(**sheets):
    """A made-up workbook; a sheet given as None is listed without its part."""
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{n}" r:id="{n}"/>' for n in sheets) + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(f'<Relationship Id="{n}" Target="worksheets/{n}.xml"/>' for n in sheets) + "</Relationships>",
        "xl/sharedStrings.xml": f"<sst {MAIN}><si><t>text</t></si></sst>",
    } | {f"xl/worksheets/{n}.xml": xml for n, xml in sheets.items() if xml is not None}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, xml in parts.items():
            zf.writestr(name, xml)
    return out.getvalue()


def test_each_fault_is_one_row(spark):
    numbered = {f"r{i}": GOOD.replace('r="1"', f'r="{n}"') for i, n in enumerate(["x", "1.0", "0", "-1", "1048577", "²"])}
    numbered["again"] = GOOD.replace("</sheetData>", '<row r="1"/></sheetData>')
    faulty = workbook(**numbered, a=GOOD, b=None, c=GOOD.replace("<v>0<", "<v>7<"), d="<worksheet>", e=GOOD.replace("2.5", "damaged"))
    files = [(1, "x", bytearray(faulty.replace(b"<v>damaged", b"<v>DAMAGED"))), (2, "y", bytearray(b"")), (3, "z", None),
             (4, "w", bytearray(workbook(a=GOOD).replace(b"<sst", b"<<st")))]
    got = scan_workbooks(spark.createDataFrame(files, "id int, path string, content binary"), keep=("id",)).collect()
    assert {(r.id, r.sheet, r.reason) for r in got} == {
        (1, "a", None), (1, "b", "missing_part"), (1, "c", "bad_string"), (1, "d", "bad_xml"), (1, "e", "damaged_part"),
        *((1, name, "bad_row") for name in numbered), (2, None, "archive"), (3, None, "archive"), (4, None, "workbook")}
    assert [r.cells for r in got if r.reason is None] == [["text", None, "2.5"]]
    assert all(r.error for r in got if r.reason)


def test_gaps_between_rows_and_cells():
    # Made-up cells: a row left out, an empty cell, character references and spaces around text.
    sheet = f"""<worksheet {MAIN}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1"><v>1.5</v></c></row>
    <row r="3"><c r="A3" t="inlineStr"><is><t> x &amp; &lt;y&gt; </t></is></c></row></sheetData></worksheet>"""
    assert list(decode_workbook(workbook(s=sheet))) == [("s", 0, ["text", None, "1.5"]), ("s", 1, []), ("s", 2, [" x & <y> "])]


def test_folder_with_a_broken_file(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(workbook(s=GOOD))
    (tmp_path / "broken.xlsx").write_bytes(b"not a workbook")  # made up
    rows, errors = read_workbooks(spark, str(tmp_path))
    assert [(r.workbook, r.cells) for r in rows.collect()] == [("a.xlsx", ["text", None, "2.5"])]
    assert [r.workbook for r in errors.collect()] == ["broken.xlsx"]


def test_delivered_sheets_start_with_their_header(spark, odd):
    first = excel_sheet_scan(spark, odd).where("row_num = 5 and sheet like '%atc2%'").select("cells").distinct().collect()
    assert first and all(r.cells[0] == "Code ATC2" for r in first)
