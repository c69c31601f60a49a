"""Schema-level steps and small column expressions on hand-made rows."""

from __future__ import annotations

import pytest

from sheaf.functions.durations import hms_to_minutes, threshold_label
from sheaf.functions.text import all_digits, matches_wildcard, ustrip


@pytest.fixture()
def wide(spark):
    return spark.createDataFrame([(1, "x", 2.5)], ["Code ATC2", "Libellé ATC2", "Montant remboursé 2021-03"])


def test_durations_and_labels(spark):
    df = spark.createDataFrame([("00:59:59",), ("01:00:00",), ("1:02:03",), ("-",), ("Abandon",)], "t string")
    out = df.select(hms_to_minutes("t").alias("m")).select(
        "m", threshold_label("m", 60, "Rapide", "Lent").alias("g")).collect()
    assert [tuple(r) for r in out] == [(59, "Rapide"), (60, "Lent"), (62, "Lent"), (None, None), (None, None)]


def test_text_helpers(spark):
    # made-up codes padded with a no-break space and a tab
    df = spark.createDataFrame([("\u00a0L01 ",), ("\tL01A\u2003",), ("Total",), (None,)], "c string")
    got = [r[0] for r in df.select(ustrip("c")).collect()]
    assert got == ["L01", "L01A", "Total", None]
    ids = spark.createDataFrame([("123",), ("12.0",), ("-1",), ("",), (None,), (" 123",)], "s string")
    assert [r[0] for r in ids.select(all_digits("s")).collect()] == [True, False, False, False, False, False]
    codes = spark.createDataFrame([("L01",), ("L01A",), ("S01EA",), ("L0",), (None,)], "c string")
    pick = lambda p: [r.c for r in codes.where(matches_wildcard("c", p)).collect()]
    assert pick("L01") == ["L01"]
    assert pick("L01%") == ["L01", "L01A"]
    assert pick("S01E%") == ["S01EA"]
    assert pick("L0_") == ["L01"]
    assert pick("%1%") == ["L01", "L01A", "S01EA"]


def test_all_digits_sees_a_line_break(spark):
    df = spark.createDataFrame([("123",), ("123\n",), ("\u0663",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(all_digits("c")).collect()] == [True, False, True, False, False]
