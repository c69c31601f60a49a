"""Product tables over time, from made-up sheets: odd headers, gaps, relistings and cost changes."""

import datetime
import random
from collections import defaultdict

import pytest

from sheaf.plans import reimbursement as rb

SHEET_ROWS = "workbook string, sheet string, row_num bigint, cells array<string>"
KEY_HEADERS = [h for h, _ in rb.PRODUCT_KEYS]


def sheet(fund, year, half, products, measures):
    """Rows of a product sheet; a product is a CIP13, a class, a rate and the cells under ``measures``."""
    rows = [["banner"]] * 5 + [[*KEY_HEADERS, *measures]]
    for cip, atc2, rate, *cells in products:
        rows.append([cip, "name", "product", "E1", "class", atc2, "label", f"{atc2}XX01", "label", rate, *cells])
    return [(f"{fund}/{year}_{half}.xlsx", f"{year}_cip13_100_non_100", i, cells) for i, cells in enumerate([*rows, ["Total"]])]


def test_wide_table_with_repeated_and_foreign_months(spark):
    measures = ["Montant remboursé 2021-01", "Montant remboursé 2021-01", "Montant remboursé 2020-02", "Base de remboursement 2021-02"]
    rows = sheet("f", 2021, "head", [("1", "A01", "65%", "5", "6", "7", "8"), ("1", "A01", "65%", "5", "6", "7", "8")], measures)
    rows += sheet("f", 2021, "tail", [("1", "A01", "65%", "9")], ["Montant remboursé 2021-07"])
    (row,) = rb.product_wide(spark.createDataFrame(rows, SHEET_ROWS)).collect()
    filled = {c: row[c] for c in rb.WIDE_MEASURE_COLUMNS if row[c] is not None}
    assert filled == {"amount_m01": 5.0, "base_m02": 8.0, "amount_m07": 9.0} and row.cip13 == "1"


def test_registry_periods(spark):
    listed = {  # half-years that list each product; the fund has no sheet for the head of 2022
        "steady": [(2021, "head"), (2021, "tail"), (2022, "tail"), (2023, "head")],
        "gap": [(2021, "head"), (2022, "tail")],
        "late": [(2023, "head")],
    }
    halves = [(2021, "head"), (2021, "tail"), (2022, "tail"), (2023, "head")]
    rows = [row for year, half in halves for row in sheet("f", year, half, [
        (cip, "A01", "65%") for cip, own in listed.items() if (year, half) in own for _ in range(2)], [])]
    rows += sheet("f", 2023, "tail", [(None, "A01", "30%")], []) + sheet("g", 2021, "head", [("steady", "A01", "65%")], [])
    random.Random(0).shuffle(rows)
    day = datetime.date
    got = rb.registry_history(spark.createDataFrame(rows, SHEET_ROWS)).select("fund", "cip13", "valid_from", "valid_to", "is_current").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("f", "steady", day(2021, 1, 1), day(2023, 6, 30), False), ("f", "gap", day(2021, 1, 1), day(2021, 6, 30), False),
        ("f", "gap", day(2022, 7, 1), day(2022, 12, 31), False), ("f", "late", day(2023, 1, 1), day(2023, 6, 30), False),
        ("f", None, day(2023, 7, 1), day(2023, 12, 31), True), ("g", "steady", day(2021, 1, 1), day(2021, 6, 30), True)], key=str)


def test_cost_drivers_same_as_plain_python(spark):
    rng = random.Random(6)
    rows, totals = [], defaultdict(lambda: [0.0, 0.0])
    for year in (2021, 2022, 2023, 2025):
        for half in ("head", "tail"):
            month = f"{year}-{1 if half == 'head' else 7:02d}"
            products = []
            for cip in [*map(str, range(12)), None]:
                if rng.random() < 0.7:
                    boxes, amount = rng.randrange(0, 5), rng.randrange(-100, 4000) / 100
                    products.append((cip, rng.choice(["A01", "B02"]) if cip == "3" else "A01", "65%", str(boxes), str(amount)))
                    key = products[-1][1], cip, year
                    totals[key][0] += boxes
                    totals[key][1] += amount
            products += products[:2]  # repeats count once
            rows += sheet("f", year, half, products, [f"Nombre de boites remboursées {month}", f"Montant remboursé {month}"])
    rows += sheet("f", 2024, "head", [("1", "A01", "65%", "1", "1")], [f"{m} 2024-01" for m in ("Nombre de boites remboursées", "Montant remboursé")])

    expected = defaultdict(lambda: [0.0] * 7)
    for year in (2022, 2023):
        for atc2, cip in {(a, c) for a, c, y in totals if y in (year - 1, year)}:
            (q0, a0), (q1, a1) = totals.get((atc2, cip, year - 1), (0, 0)), totals.get((atc2, cip, year), (0, 0))
            parts = [0.0] * 4
            if q1 > 0 and not q0 > 0:
                parts[0] = a1 - a0
            elif q0 > 0 and not q1 > 0:
                parts[1] = a1 - a0
            else:
                parts[2] = (q1 - q0) * a0 / q0 if q0 else 0.0
                parts[3] = a1 - a0 - parts[2]
            expected[atc2, year] = [x + y for x, y in zip(expected[atc2, year], [a0, a1, a1 - a0, *parts])]
    got = {(r.code_atc2, r.year): list(r)[3:] for r in rb.cost_drivers(spark.createDataFrame(rows, SHEET_ROWS)).collect()}
    assert set(got) == set(expected)
    for key, figures in got.items():
        assert figures == pytest.approx(expected[key], abs=1e-3)
        assert sum(figures[3:]) == pytest.approx(figures[2], abs=1e-3)


def test_cheapest_equivalents(spark):
    measures = ["Nombre de boites remboursées 2021-01", "Montant remboursé 2021-01", "Nombre de boites remboursées 2021-02", "Montant remboursé 2021-02"]
    rows = sheet("f", 2021, "head", [("1", "A01", "65%", "10", "20", "5", None), ("2", "A01", "65%", "10", "50", "x", "9"), ("3", "A01", "65%", "4", "4"),
                                     ("4", "A01", "30%", "2", "9"), ("5", "A01", "65%", "0", "9"), ("6", "B02", "65%", "1", "7"), ("6", "B02", "65%", "1", "7")], measures)
    names = {"1": "Brand 5 mg, tablet", "2": "GENERIC  5  MG, TABLET", "3": "Other 10 mg", "4": "Brand 5 mg, tablet", "5": "Brand 5 mg, tablet", "6": "No digits"}
    rows = [(w, s, i, [*c[:2], names[c[0]], *c[3:]] if i > 5 and c[0] in names else c) for w, s, i, c in rows]
    got = {(r.fund, r.year, r.code_atc5): tuple(r)[3:] for r in rb.substitution(spark.createDataFrame(rows, SHEET_ROWS)).collect()}
    assert got == {("f", 2021, "A01XX01"): (4, 83.0, 30.0), ("f", 2021, "B02XX01"): (1, 7.0, 0.0)}
