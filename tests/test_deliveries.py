"""Facts of a delivery of workbooks, some of which are broken."""

from sheaf.plans.deliveries import load_delivery
from sheaf.plans.reimbursement import read_level_csv, write_level_csv
from tests.test_xlsx import MAIN, workbook

FILES = "file_id bigint, path string, content binary"
MEASURES = ["Base de remboursement", "Nombre de boites remboursées", "Montant remboursé"]


def sheet(year, level, month, amounts):
    """A made-up class sheet with one month and one row for each amount."""
    n = level[-1]
    code = {"2": "A01", "3": "A01B", "4": "A01BC", "5": "A01BC02"}[n]
    rows = [["banner"]] * 5 + [[f"Code ATC{n}", f"Libellé ATC{n}", "Taux de remboursement", *(f"{m} {year}-{month:02d}" for m in MEASURES)]]
    rows += [[code, "label", f"{65 + i}%", str(2 * a), "3", str(a)] for i, a in enumerate(amounts)] + [["Total"]]
    cells = lambda row: "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in row)
    return f"<worksheet {MAIN}><sheetData>" + "".join(f"<row>{cells(row)}</row>" for row in rows) + "</sheetData></worksheet>"


def half(year, month, amounts, **changes):
    sheets = {f"{year}_{level}_100_non_100": sheet(year, level, month, amounts) for level in ("atc2", "atc3", "atc4", "atc5")}
    return workbook(**(sheets | {f"{year}_{level}_100_non_100": xml for level, xml in changes.items()}))


def report(spark, files, target):
    rows = load_delivery(spark.createDataFrame([(i, p, bytearray(c)) for i, p, c in files], FILES), str(target)).collect()
    return {(r.fund, r.year, r.level): tuple(r)[3:] for r in rows}


def test_faults_stay_where_they_are(spark, tmp_path):
    sound = [(1, "f/2021_head.xlsx", half(2021, 1, [10, 20])), (2, "f/2021_tail.xlsx", half(2021, 7, [1, 2])),
             (3, "g/2030_head.xlsx", half(2030, 1, [5])), (4, "g/2030_tail.xlsx", half(2030, 7, [7]))]
    whole = report(spark, sound, tmp_path / "sound")
    assert whole == {("f", 2021, level): ("loaded", 4, 66.0, 12.0, 33.0) for level in ("atc2", "atc3", "atc4", "atc5")} | {
        ("g", 2030, level): ("loaded", 2, 24.0, 6.0, 12.0) for level in ("atc2", "atc3", "atc4", "atc5")}

    bad_row = sheet(2021, "atc3", 7, [1, 2]).replace("<row>", '<row r="x">', 1)
    empty = f"<worksheet {MAIN}><sheetData/></worksheet>"
    broken = [*sound[:1], (5, "f/2021_tail.xlsx", half(2021, 7, [1, 2], atc3=bad_row, atc4=None, atc5=empty)), *sound[1:],
              (6, "g/2031_head.xlsx", b"<html>"), (7, "notes.txt", b"")]
    got = report(spark, broken, tmp_path / "broken")
    none = ("skipped", 0, None, None, None)
    assert got == whole | {("f", 2021, "atc3"): none, ("f", 2021, "atc4"): none, ("f", 2021, "atc5"): ("loaded", 0, None, None, None)} | {
        ("g", 2031, level): none for level in ("atc2", "atc3", "atc4", "atc5")}
    errors = spark.read.parquet(str(tmp_path / "broken" / "errors")).collect()
    assert {(e.path, e.sheet, e.reason) for e in errors} == {
        ("f/2021_tail.xlsx", "2021_atc3_100_non_100", "bad_row"), ("f/2021_tail.xlsx", "2021_atc4_100_non_100", "missing_part"),
        ("g/2031_head.xlsx", None, "archive"), ("notes.txt", None, "archive")}
    assert all(e.message for e in errors)


def test_empty_delivery(spark, tmp_path):
    assert report(spark, [], tmp_path / "none") == {}


def test_csv_has_one_file_for_each_small_fund(spark, tmp_path):
    facts = spark.range(400).repartition(8).selectExpr(
        "concat('f', id % 20) AS fund", "'atc2' AS level", "'A01' AS code", "'x' AS label", "'65%' AS rate",
        "DATE'2021-01-01' AS month", "1D AS base", "1D AS boxes", "1D AS amount")
    write_level_csv(facts, str(tmp_path), ["atc2"])
    assert len(list(tmp_path.glob("atc2/fund=*/*.csv"))) == 20
    assert read_level_csv(spark, str(tmp_path), ["atc2"]).count() == 400
