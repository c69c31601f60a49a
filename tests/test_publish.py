"""Source checks and repairs of exports from made-up lines."""

import datetime

import pytest

from sheaf.plans.publish import repaired_facts, source_differences

LINES = "export_file string, line_no bigint, code string, label string, rate string, month date, base double, amount double, boxes double"
FACTS = "fund string, level string, code string, label string, rate string, month date, base double, boxes double, amount double"
JAN, FEB = datetime.date(2021, 1, 1), datetime.date(2021, 2, 1)


def lines(spark, rows):
    return spark.createDataFrame([(f, i, *r) for i, (f, *r) in enumerate(rows, 1)], LINES)


def test_source_differences(spark):
    plain, later, other = "f/REMB_ATC2_2021_2024.csv", "f/REMB_ATC2_2021_2024_bis.csv", "f/REMB_ATC3_2021_2024.csv"
    exported = lines(spark, [
        (plain, "A01", "x", "65%", JAN, 10.0, 6.5, 1.0), (plain, "A01", "y", "65%", FEB, 1.0, None, 1.0), (plain, "A01", "y", "65%", FEB, 1.0, 1.0, 1.0),
        (plain, "B02", "x", "65%", JAN, 1.0, 1.0, 1.0), (later, "A01", "x", "65%", JAN, 10.0, 6.51, 1.0), (later, "A01", "x", "65%", FEB, 2.0, None, 2.0),
        (other, "A01B", "x", "65%", JAN, 1.0, 1.0, 1.0), ("f/notes.csv", "A01", "x", "65%", JAN, 1.0, 1.0, 1.0)])
    facts = spark.createDataFrame([
        ("f", "atc2", "A01", "x", "65%", JAN, 10.0, 1.0, 6.504), ("f", "atc2", "A01", "x", "65%", FEB, 2.0, 2.0, 1.0),
        ("f", "atc4", "A01BC", "x", "65%", JAN, 1.0, 1.0, 1.0), ("g", "atc2", "A01", "x", "65%", JAN, 1.0, None, 1.0)], FACTS)
    got = source_differences(facts, exported).select("fund", "export_file", "code", "month", "status", "file_amount", "sheet_amount").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("f", plain, "B02", JAN, "extra", 1.0, None), ("f", later, "A01", JAN, "changed", 6.51, 6.504), ("f", later, "A01", FEB, "changed", None, 1.0),
        ("f", other, "A01B", JAN, "extra", 1.0, None), ("f", None, "A01BC", JAN, "missing", None, 1.0), ("g", None, "A01", JAN, "missing", None, 1.0)], key=str)


def test_repairs(spark):
    plain, later = "f/REMB_ATC3_2021_2024.csv", "g/REMB_ATC2_2021_2024_bis.csv"
    rows = [
        (plain, " A01B ", "one ", "65%", JAN, 10.0, None, None), (plain, "A01B", None, "65%", JAN, None, None, 3.0),  # one fact, amount filled
        (plain, "A01B", "one", "30%", JAN, 1.0, 1.0, 1.0), (plain, "A01B", "one", "30%", JAN, 1.0, 2.0, 1.0),             # contradiction
        (plain, "A01", "one", "65%", JAN, 1.0, 1.0, 1.0), (plain, None, "one", "65%", JAN, 1.0, 1.0, 1.0),                # wrong codes
        (plain, "B02C", "a", "65%", FEB, 1.0, 1.0, 1.0), (plain, "B02C", "b", "65%", FEB, 1.0, 1.0, 1.0), (plain, "B02C", None, "n/a", FEB, 1.0, None, 1.0),
        ("g/REMB_ATC2_2021_2024.csv", "C03", "old", "65%", JAN, 9.0, 9.0, 9.0), (later, "C03", "new", "65%", JAN, 1.0, 1.0, 1.0)]
    expected = [("f", "atc3", "A01B", "one", "65%", JAN, 10.0, 6.5, 3.0, True), ("f", "atc3", "B02C", "a", "65%", FEB, 1.0, 1.0, 1.0, False),
                ("f", "atc3", "B02C", "b", "65%", FEB, 1.0, 1.0, 1.0, False), ("f", "atc3", "B02C", None, "n/a", FEB, 1.0, None, 1.0, False),
                ("g", "atc2", "C03", "new", "65%", JAN, 1.0, 1.0, 1.0, False)]
    for given in (rows, (rows * 2)[::-1]):  # neither order nor repeats matter
        clean, set_aside = repaired_facts(lines(spark, given))
        got = sorted(map(tuple, clean.collect()), key=str)
        assert [r[:6] + r[9:] for r in got] == [r[:6] + r[9:] for r in sorted(expected, key=str)]
        assert [r[7] for r in got] == [pytest.approx(r[7]) for r in sorted(expected, key=str)]
        reasons = sorted((r.reason, r.code or "", r.rate) for r in set_aside.collect())
        assert reasons == sorted([("code_length", "", "65%"), ("code_length", "A01", "65%"), ("contradiction", "A01B", "30%"), ("contradiction", "A01B", "30%")]
                                 * (len(given) // len(rows)))
