"""Product tables and header checks against plain-Python versions of the same rules."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from sheaf.plans import reimbursement as rb

_MEASURE = re.compile(r"^(Base de remboursement|Nombre de boites remboursées|Montant remboursé) (\d{4})-(\d{2})$")
_NUM = re.compile(r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")
_SHORT = {"Base de remboursement": "base", "Nombre de boites remboursées": "boxes", "Montant remboursé": "amount"}


def _num(text):
    m = _NUM.match(text) if text is not None else None
    return float(m.group(1)) if m else None


@pytest.fixture(scope="module")
def odd_rows(spark, data_root):
    return [r.asDict() for r in rb.read_sheet_rows(spark, f"{data_root}/odd").collect()]


def _sheets(rows):
    sheets = defaultdict(dict)
    for r in rows:
        sheets[(r["workbook"], r["sheet"])][r["row_num"]] = r["cells"]
    return sheets


def _expected_wide(rows):
    halves = defaultdict(list)
    for (wb, sheet), by_num in _sheets(rows).items():
        m = re.match(r"^(\d{4})_cip13_100_non_100$", sheet)
        w = re.match(r"^([^/]*)/(\d{4})_(head|tail)\.xlsx$", wb)
        if not m or not w or 5 not in by_num:
            continue
        header, last = by_num[5], max(by_num)
        seen = set()
        for num in sorted(by_num):
            if num <= 5 or num >= last:
                continue
            cells = by_num[num]
            if tuple(cells) in seen:
                continue
            seen.add(tuple(cells))
            get = lambda name: cells[header.index(name)] if name in header and header.index(name) < len(cells) else None
            keys = {n: get(h) for h, n in rb.PRODUCT_KEYS}
            meas = {}
            for i, h in enumerate(header):
                mm = _MEASURE.match(h or "")
                if mm and 1 <= int(mm.group(3)) <= 12:
                    meas[f"{_SHORT[mm.group(1)]}_m{mm.group(3)}"] = _num(cells[i] if i < len(cells) else None)
            halves[(w.group(1), int(m.group(1)), w.group(3))].append((keys, meas))
    out = []
    for (fund, year, half), items in halves.items():
        if half != "head":
            continue
        tails = halves.get((fund, year, "tail"), [])
        matched = set()
        for hk, hm in items:
            partners = [(i, t) for i, t in enumerate(tails)
                        if t[0]["cip13"] == hk["cip13"] and t[0]["rate"] == hk["rate"]]
            for i, (tk, tm) in partners:
                matched.add(i)
                out.append((fund, year, hk, {**tm, **{k: v for k, v in hm.items() if v is not None}}))
            if not partners:
                out.append((fund, year, hk, hm))
        for i, (tk, tm) in enumerate(tails):
            if i not in matched:
                out.append((fund, year, tk, tm))
    # tail-only years
    for (fund, year, half), items in halves.items():
        if half == "tail" and (fund, year, "head") not in halves:
            out.extend((fund, year, tk, tm) for tk, tm in items)
    cols = rb.WIDE_MEASURE_COLUMNS
    return sorted(
        (f, y, *[k[n] for _, n in rb.PRODUCT_KEYS], *[m.get(c) for c in cols]) for f, y, k, m in out)


def test_product_wide_matches_plain_python(spark, data_root, odd_rows):
    got = rb.product_wide(rb.read_sheet_rows(spark, f"{data_root}/odd")).collect()
    got = sorted(tuple(r) for r in got)
    want = _expected_wide(odd_rows)
    assert len(got) == len(want)
    key = lambda t: tuple((x is None, str(x)) for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)


def test_header_validation_flags(spark, data_root, odd_rows):
    got = {(r.workbook, r.sheet): r for r in rb.header_validation(rb.read_sheet_rows(spark, f"{data_root}/odd")).collect()}
    for (wb, sheet), by_num in _sheets(odd_rows).items():
        r = got[(wb, sheet)]
        header = by_num.get(5) or []
        kind = re.match(r"^\d{4}_(atc[2-5]|cip13)_", sheet).group(1)
        keys = ([h for h, _ in rb.PRODUCT_KEYS] if kind == "cip13"
                else [f"Code ATC{kind[-1]}", f"Libellé ATC{kind[-1]}", "Taux de remboursement"])
        later = header[len(keys):]
        good = [h for h in later if h is not None and re.match(
            r"^(Base de remboursement|Nombre de boites remboursées|Montant remboursé) \d{4}-(0[1-9]|1[0-2])$", h)]
        bad = [h for h in later if h not in good]
        year = sheet[:4]
        months = range(1, 7) if wb.endswith("_head.xlsx") else range(7, 13)
        expected = sorted(f"{m} {year}-{mm:02d}" for m in _SHORT for mm in months)
        ok = header[:len(keys)] == keys and not bad and sorted(good) == expected
        assert (r.kind, r.n_cells, r.n_measures, list(r.bad_headers), r.ok) == \
            (kind, len(header), len(good), bad, ok)


def test_rejected_sheets_and_skipped_halves_are_written(spark, data_root, tmp_path, odd_rows):
    tables = f"{data_root}/odd"
    out = str(tmp_path / "validation")
    result = rb.sheet_header_validation(spark, tables, output_dir=out)
    rejected = spark.read.parquet(f"{out}/rejected")
    assert sorted(map(tuple, rejected.collect())) == sorted(map(tuple, result.where("NOT ok").collect()))
    facts_out = str(tmp_path / "facts")
    rb.class_monthly_facts(spark, tables, output_dir=facts_out)
    skipped = {(r.fund, r.year, r.kind) for r in spark.read.parquet(f"{facts_out}/skipped").collect()}
    halves = defaultdict(set)
    for r in odd_rows:
        m = re.match(r"^(\d{4})_(atc[2-5])_100_non_100$", r["sheet"])
        w = re.match(r"^([^/]*)/\d{4}_(head|tail)\.xlsx$", r["workbook"])
        if m and w:
            halves[(w.group(1), int(m.group(1)), m.group(2))].add(w.group(2))
    assert skipped == {k for k, v in halves.items() if v != {"head", "tail"}}
    levels = sorted(p.name for p in (tmp_path / "facts" / "csv").iterdir() if p.is_dir())
    assert levels == ["atc2", "atc3", "atc4", "atc5"]


def test_measure_places_are_found_for_each_sheet(spark):
    header = ["CIP13", "Montant remboursé 2021-02", "Base de remboursement 2021-01", "Montant remboursé 2020-01"]
    cells = [["banner"]] * 5 + [header, ["1", "2", "3", "4"], ["Total"]]
    rows = spark.createDataFrame([("f/2021_head.xlsx", "2021_cip13_100_non_100", i, c) for i, c in enumerate(cells)],
                                 "workbook string, sheet string, row_num bigint, cells array<string>")
    (row,) = rb.distinct_product_rows(rows).collect()
    found = dict(zip(rb.WIDE_MEASURE_COLUMNS, row.places))
    assert {name: at for name, at in found.items() if at is not None} == {"base_m01": 2, "amount_m02": 1}
