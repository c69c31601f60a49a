"""Drug reimbursement reports: half-year workbook sheets to monthly facts.

The input holds decoded spreadsheet rows ``(workbook, sheet, row_num, cells)``
of workbooks ``{fund}/{year}_{head|tail}.xlsx``.  Class sheets
``{year}_{atc2..atc5}_100_non_100`` list one row per drug class and rate;
product sheets ``{year}_cip13_100_non_100`` one row per product.  Rows 0-4 are
banner text, row 5 the header, then data rows, then a ``Total`` footer.  Each
header names a measure and a month (``Montant remboursé 2021-03``); the two
halves of a year carry different months.

Design for size:

* Per-sheet facts (header and last row) come from one grouped aggregation,
  then are joined back on ``(workbook, sheet)``; a sheet with very many rows
  is combined map-side and its join partition split by adaptive execution.
* Sheet rows are paired with their header by zipping the two arrays, and the
  halves are paired on ``(fund, year, level, position)``, a key that is unique
  per side, so no pairing step can concentrate one sheet in one task.
* Measures are unpivoted from the zipped arrays and summed with partial
  aggregation; the row position is ``row_num - 6`` because ``row_num`` is
  the 0-based position of the row within its sheet.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.functions.numbers import parse_number, round_half_even
from sheaf.functions.text import all_digits, ustrip
from sheaf.operators.frame import move_column, rename_columns, trim_header_suffix, union_aligned
from sheaf.session import fresh_output_dir
from sheaf.sources.csv import CSV_READ_OPTIONS, write_csv
from sheaf.sources.tables import read_table, spread_small

HEADER_ROW = 5
FIRST_DATA_ROW = HEADER_ROW + 1
CLASS_LEVELS = ["atc2", "atc3", "atc4", "atc5"]
YEARS = [2021, 2022, 2023, 2024]
# Code length at each class level.
LEVEL_CODE_LENGTH = {"atc2": 3, "atc3": 4, "atc4": 5, "atc5": 7}
# Sheet names: year, kind (class level or products) and the rate scope suffix.
SHEET_PATTERN = r"^(\d{4})_(atc[2-5]|cip13)_100_non_100$"
WORKBOOK_PATTERN = r"^([^/]*)/(\d{4})_(head|tail)\.xlsx$"
# Measure headers ``<measure> YYYY-MM`` and the short name of each measure.
MEASURES = {
    "Base de remboursement": "base",
    "Nombre de boites remboursées": "boxes",
    "Montant remboursé": "amount",
}
MEASURE_HEADER = (r"^(" + "|".join(MEASURES) + r") (\d{4})-(\d{2})$")
# Months of each half of the year.
_MEASURE_HEADER_VALID_MONTH = r"^(" + "|".join(MEASURES) + r") (\d{4})-(0[1-9]|1[0-2])$"
HALF_MONTHS = {"head": list(range(1, 7)), "tail": list(range(7, 13))}
# Key columns of product sheets, in sheet order, and their output names.
PRODUCT_KEYS = [
    ("CIP13", "cip13"), ("NOM COURT", "nom_court"), ("PRODUIT", "produit"),
    ("Code EphMRA", "code_ephmra"), ("Classe EphMRA", "classe_ephmra"),
    ("Code ATC2", "code_atc2"), ("Libellé ATC2", "libelle_atc2"),
    ("Code ATC5", "code_atc5"), ("Libellé ATC5", "libelle_atc5"),
    ("Taux de remboursement", "rate"),
]
RATE_HEADER = "Taux de remboursement"

FACT_KEYS = ["fund", "level", "code", "label", "rate", "month"]
FACT_COLUMNS = [*FACT_KEYS, "base", "boxes", "amount"]


def class_key_headers(level: str) -> list[str]:
    """Key headers of a class sheet: code, label and rate."""
    n = level[-1]
    return [f"Code ATC{n}", f"Libellé ATC{n}", RATE_HEADER]


def read_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_rows")


# ---------------------------------------------------------------- sheet structure

def with_sheet_attributes(rows: DataFrame, sheet_pattern: str = SHEET_PATTERN) -> DataFrame:
    """Add ``fund``, ``half``, ``year`` and ``kind`` parsed from workbook and sheet names.

    Rows of sheets that do not follow the naming get NULL attributes.
    """
    kind = F.regexp_extract("sheet", sheet_pattern, 2)
    half = F.regexp_extract("workbook", WORKBOOK_PATTERN, 3)
    return rows.withColumns({
        "fund": F.substring_index("workbook", "/", 1),
        "half": F.when(half != "", half),
        "year": F.regexp_extract("sheet", sheet_pattern, 1).try_cast("int"),
        "kind": F.when(kind != "", kind),
    })


def sheet_meta(rows: DataFrame) -> DataFrame:
    """Per workbook and sheet: the header (row 5, NULL when absent), the last row number
    and ``slots``, the decoded measure headers (see :func:`measure_slots`).

    The last row comes from a hash aggregation over row numbers only; headers
    are the rows numbered 5, a filter the Parquet scan applies.  The cells of
    the other rows never enter an aggregation.  Headers are decoded here, once
    per sheet, rather than once per data row.
    """
    last = rows.groupBy("workbook", "sheet").agg(
        F.max("row_num").alias("last_row"),
        F.count_if(F.col("row_num") > HEADER_ROW).alias("rows_after_header"))
    headers = (rows.where(F.col("row_num") == HEADER_ROW)
               .select("workbook", "sheet", F.col("cells").alias("header"))
               .dropDuplicates(["workbook", "sheet"]))
    meta = last.join(headers, ["workbook", "sheet"], "left")
    return meta.withColumn("slots", measure_slots(F.col("header")))


def data_rows(rows: DataFrame, kinds: list[str] | None = None, years: list[int] | None = None,
              spread: bool | None = None) -> DataFrame:
    """Data rows (after the header, footer excluded) with their sheet attributes and header.

    Adds ``pos``, the 0-based position among the sheet's data rows.  Filters on
    kind and year are applied before the per-sheet aggregation.  ``spread``
    overrides the check for a single-split scan (pass it when ``rows`` is not
    a plain scan).
    """
    r = with_sheet_attributes(rows)
    if kinds is not None:
        r = r.where(F.col("kind").isin(*kinds))
    if years is not None:
        r = r.where(F.col("year").isin(*years))
    r = spread_small(r, spread)
    meta = sheet_meta(r.select("workbook", "sheet", "row_num", "cells"))
    body = r.where(F.col("row_num") > HEADER_ROW).join(meta, ["workbook", "sheet"])
    return body.where(F.col("row_num") < F.col("last_row")).withColumn(
        "pos", F.col("row_num") - F.lit(FIRST_DATA_ROW))


def complete_pairs(rows: DataFrame, kinds: list[str], years: list[int] | None = None) -> DataFrame:
    """``(fund, year, kind)`` whose sheet exists in both the head and the tail workbook."""
    r = with_sheet_attributes(rows.select("workbook", "sheet")).where(F.col("kind").isin(*kinds))
    if years is not None:
        r = r.where(F.col("year").isin(*years))
    halves = r.select("fund", "year", "kind", "half").distinct()
    return halves.groupBy("fund", "year", "kind").agg(
        F.count_if(F.col("half") == "head").alias("_h"),
        F.count_if(F.col("half") == "tail").alias("_t"),
    ).where((F.col("_h") > 0) & (F.col("_t") > 0)).select("fund", "year", "kind")


def field(header: Column, cells: Column, name: str) -> Column:
    """The cell under header ``name`` (NULL when the header lacks it or the row is short)."""
    pos = F.array_position(header, F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(cells, pos))


def measure_slots(header: Column) -> Column:
    """``array<struct<pos, measure, month>>`` for every measure header ``<measure> YYYY-MM``.

    ``pos`` is the 0-based header position; headers with another text or an
    invalid month are left out.
    """
    decoded = F.transform(header, lambda h, i: F.struct(
        i.alias("pos"),
        F.regexp_extract(h, MEASURE_HEADER, 1).alias("label"),
        F.try_to_date(F.concat(F.regexp_extract(h, MEASURE_HEADER, 2), F.lit("-"),
                               F.regexp_extract(h, MEASURE_HEADER, 3), F.lit("-01")),
                      "yyyy-MM-dd").alias("month"),
    ))
    kept = F.filter(decoded, lambda d: F.coalesce(d["label"] != "", F.lit(False)) & d["month"].isNotNull())
    return F.transform(kept, lambda d: F.struct(
        d["pos"].alias("pos"), _measure_name(d["label"]).alias("measure"), d["month"].alias("month")))


def measure_cells(slots: Column, cells: Column) -> Column:
    """``array<struct<measure, month, text>>``: a row's cells under its sheet's measure headers."""
    return F.transform(slots, lambda d: F.struct(
        d["measure"].alias("measure"), d["month"].alias("month"),
        F.try_element_at(cells, d["pos"] + 1).alias("text")))


def _measure_name(label: Column) -> Column:
    expr = None
    for text, short in MEASURES.items():
        expr = F.when(label == text, F.lit(short)) if expr is None else expr.when(label == text, F.lit(short))
    return expr


# ---------------------------------------------------------------- class facts

def _class_rows(rows: DataFrame, levels: list[str], years: list[int] | None,
                spread: bool | None = None) -> DataFrame:
    d = data_rows(rows, kinds=levels, years=years, spread=spread)
    keys = {lvl: class_key_headers(lvl) for lvl in levels}
    code = label = rate = None
    for lvl, (c_name, l_name, r_name) in keys.items():
        is_lvl = F.col("kind") == lvl
        c = field(F.col("header"), F.col("cells"), c_name)
        lab = field(F.col("header"), F.col("cells"), l_name)
        rt = field(F.col("header"), F.col("cells"), r_name)
        code = F.when(is_lvl, c) if code is None else code.when(is_lvl, c)
        label = F.when(is_lvl, lab) if label is None else label.when(is_lvl, lab)
        rate = F.when(is_lvl, rt) if rate is None else rate.when(is_lvl, rt)
    return d.select("fund", "year", F.col("kind").alias("level"), "half", "row_num", "pos",
                    code.alias("code"), label.alias("label"), rate.alias("rate"),
                    measure_cells(F.col("slots"), F.col("cells")).alias("measures"))


def paired_class_rows(rows: DataFrame, levels: list[str] = CLASS_LEVELS,
                      years: list[int] | None = None, spread: bool | None = None) -> DataFrame:
    """The k-th head data row next to the k-th tail data row of each fund, year and level.

    Keys come from the head row; the measures of both rows are concatenated.
    Surplus rows of the longer half are dropped, and a year and level missing
    a half has no pair at all.
    """
    c = _class_rows(rows, levels, years, spread)
    head = c.where(F.col("half") == "head").select(
        "fund", "year", "level", "pos", F.col("row_num").alias("row_pos"), "code", "label", "rate",
        F.col("measures").alias("_hm"))
    tail = c.where(F.col("half") == "tail").select(
        "fund", "year", "level", "pos", F.col("measures").alias("_tm"))
    paired = head.join(tail, ["fund", "year", "level", "pos"])
    return paired.select("fund", "year", "level", "pos", "row_pos", "code", "label", "rate",
                         F.concat("_hm", "_tm").alias("measures"))


def _monthly_sums(long: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Sum each measure per fact key (and ``extra`` columns); keep keys with at least one value."""
    agg = long.groupBy(*extra, *FACT_KEYS).agg(
        *[F.sum(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in ("base", "boxes", "amount")])
    return agg.where(F.coalesce("base", "boxes", "amount").isNotNull()).select(*extra, *FACT_COLUMNS)


def _valid_code(code: Column, level: Column) -> Column:
    expr = None
    for lvl, n in LEVEL_CODE_LENGTH.items():
        cond = (level == lvl) & (F.length(code) == n)
        expr = cond if expr is None else expr | cond
    return code.isNotNull() & expr


def class_facts(rows: DataFrame, levels: list[str] = CLASS_LEVELS, years: list[int] | None = None,
                spread: bool | None = None, by_year: bool = False) -> DataFrame:
    """Monthly facts per fund, level, code, label, rate and month from positionally paired halves.

    Codes are stripped of Unicode white space and must have the level's length;
    cells are numbers rounded half-to-even at 2 decimals before summing.
    With ``by_year`` the facts of each sheet year stay apart, in a column
    ``year``: a sheet may also name months of another year.
    """
    extra = ["year"] if by_year else []
    p = paired_class_rows(rows, levels, years, spread).withColumn("code", ustrip(F.col("code")))
    p = p.where(_valid_code(F.col("code"), F.col("level"))
                & F.col("label").isNotNull() & F.col("rate").isNotNull())
    long = p.select(*extra, "fund", "level", "code", "label", "rate", F.explode("measures").alias("m")) \
        .select(*extra, "fund", "level", "code", "label", "rate", F.col("m.measure").alias("measure"),
                F.col("m.month").alias("month"),
                round_half_even(parse_number(F.col("m.text"))).alias("value")) \
        .where(F.col("value").isNotNull())
    return _monthly_sums(long, extra)


def class_facts_by_key(rows: DataFrame, levels: list[str] = CLASS_LEVELS,
                       years: list[int] | None = None) -> DataFrame:
    """Monthly facts where every sheet row keeps its own code, label and rate (no pairing)."""
    c = _class_rows(rows, levels, years)
    complete = complete_pairs(rows, levels, years).withColumnRenamed("kind", "level")
    c = c.join(complete, ["fund", "year", "level"], "left_semi").withColumn("code", ustrip(F.col("code")))
    c = c.where(_valid_code(F.col("code"), F.col("level"))
                & F.col("label").isNotNull() & F.col("rate").isNotNull())
    long = c.select("fund", "level", "code", "label", "rate", F.explode("measures").alias("m")) \
        .select("fund", "level", "code", "label", "rate", F.col("m.measure").alias("measure"),
                F.col("m.month").alias("month"),
                round_half_even(parse_number(F.col("m.text"))).alias("value")) \
        .where(F.col("value").isNotNull())
    return _monthly_sums(long)


def class_long(rows: DataFrame, levels: list[str] = CLASS_LEVELS, years: list[int] | None = None) -> DataFrame:
    """The paired rows unpivoted: one row per paired row, measure header and month, nothing summed."""
    p = paired_class_rows(rows, levels, years)
    inv = {v: k for k, v in MEASURES.items()}
    label = None
    for short, text in inv.items():
        name = F.lit(text.replace(" ", "_"))
        label = F.when(F.col("m.measure") == short, name) if label is None else \
            label.when(F.col("m.measure") == short, name)
    return p.select("fund", "level", "row_pos", "code", "label", "rate", F.explode("measures").alias("m")) \
        .select("fund", "level", F.year("m.month").alias("year"), "row_pos", "code", "label", "rate",
                label.alias("measure"), F.month("m.month").alias("month_no"),
                F.col("m.month").alias("month"),
                round_half_even(parse_number(F.col("m.text"))).alias("value"))


def missing_halves(rows: DataFrame, kinds: list[str] = CLASS_LEVELS, years: list[int] | None = None) -> DataFrame:
    """``(fund, year, kind, has_head, has_tail)`` for sheets present in one half only."""
    r = with_sheet_attributes(rows.select("workbook", "sheet")).where(F.col("kind").isin(*kinds))
    if years is not None:
        r = r.where(F.col("year").isin(*years))
    return r.groupBy("fund", "year", "kind").agg(
        F.max(F.col("half") == "head").alias("has_head"),
        F.max(F.col("half") == "tail").alias("has_tail"),
    ).where(~(F.col("has_head") & F.col("has_tail")))


def rejected_class_rows(rows: DataFrame, levels: list[str] = CLASS_LEVELS,
                        years: list[int] | None = None) -> DataFrame:
    """Class data rows that the monthly facts leave out, each with the first reason that applies.

    Reasons: ``missing_half`` (the other half's sheet is absent), ``no_partner``
    (no row at the same position in the other half), then for head rows the
    key checks ``code_missing``, ``code_length``, ``label_missing`` and
    ``rate_missing``.  Tail rows give their months but not their keys, so they
    are only rejected for the first two reasons.
    """
    c = _class_rows(rows, levels, years).withColumn("code", ustrip(F.col("code")))
    complete = complete_pairs(rows, levels, years).withColumnRenamed("kind", "level") \
        .withColumn("_complete", F.lit(True))
    c = c.join(complete, ["fund", "year", "level"], "left")
    slots = c.select("fund", "year", "level", "pos", "half")
    partner = slots.withColumn("half", F.when(F.col("half") == "head", "tail").otherwise("head")) \
        .dropDuplicates().withColumn("_partner", F.lit(True))
    c = c.join(partner, ["fund", "year", "level", "pos", "half"], "left")
    is_head = F.col("half") == "head"
    reason = (F.when(F.col("_complete").isNull(), F.lit("missing_half"))
              .when(F.col("_partner").isNull(), F.lit("no_partner"))
              .when(is_head & F.col("code").isNull(), F.lit("code_missing"))
              .when(is_head & ~_valid_code(F.col("code"), F.col("level")), F.lit("code_length"))
              .when(is_head & F.col("label").isNull(), F.lit("label_missing"))
              .when(is_head & F.col("rate").isNull(), F.lit("rate_missing")))
    return c.select("fund", F.col("year").cast("int").alias("year"), "level", "half", "row_num",
                    "code", "label", "rate", reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- products

def product_rows(rows: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Product data rows with their key cells by header name and their measure cells."""
    d = data_rows(rows, kinds=["cip13"], years=years)
    return d.select(
        "workbook", "sheet", "fund", "year", "half", "row_num", "pos", "cells", "header",
        *[field(F.col("header"), F.col("cells"), h).alias(n) for h, n in PRODUCT_KEYS],
        measure_cells(F.col("slots"), F.col("cells")).alias("measures"))


WIDE_MEASURE_COLUMNS = [f"{m}_m{mm:02d}" for m in ("base", "boxes", "amount") for mm in range(1, 13)]
PRODUCT_KEY_NAMES = [n for _, n in PRODUCT_KEYS]


def distinct_product_rows(rows: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Product data rows, exact repeats within a sheet once, with their sheet's header and measure headers.

    Repeats go before any cell is decoded, and only the cells travel for it.
    ``places`` are the sheet's :func:`wide_positions`, found once for all its rows.
    """
    r = with_sheet_attributes(rows).where((F.col("kind") == "cip13") & F.col("half").isNotNull())
    if years is not None:
        r = r.where(F.col("year").isin(*years))
    r = spread_small(r)
    meta = sheet_meta(r.select("workbook", "sheet", "row_num", "cells"))
    body = r.where(F.col("row_num") > HEADER_ROW).join(meta.select("workbook", "sheet", "last_row"), ["workbook", "sheet"])
    once = body.where(F.col("row_num") < F.col("last_row")).select("workbook", "sheet", "fund", "year", "half", "cells").distinct()
    places = wide_positions(F.col("slots"), F.col("year")).alias("places")
    return once.join(with_sheet_attributes(meta).select("workbook", "sheet", "header", "slots", places), ["workbook", "sheet"])


def wide_positions(slots: Column, year: Column) -> Column:
    """Where a sheet has each of ``WIDE_MEASURE_COLUMNS``; NULL for those it lacks.

    Months of another year than the sheet's are left out.  Of repeated headers
    the first one counts.
    """
    of_year = F.filter(slots, lambda d: F.year(d["month"]) == year)
    names = F.transform(of_year, lambda d: F.concat(d["measure"], F.lit("_m"), F.date_format(d["month"], "MM")))
    places = F.transform(F.array(*map(F.lit, WIDE_MEASURE_COLUMNS)), lambda name: F.array_position(names, name).cast("int"))
    return F.transform(places, lambda i: F.when(i > 0, F.try_element_at(of_year, i)["pos"]))


def product_wide(rows: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Head and tail product rows of each fund and year matched on CIP13 and rate.

    Exact repeated rows of a sheet count once.  The match is a full outer join
    with NULL equal to NULL; descriptive cells come from the head row, else the
    tail row; measure columns hold the parsed numbers of both halves.
    """
    p = distinct_product_rows(rows, years)
    numbers = F.transform("places", lambda i: parse_number(F.when(i.isNotNull(), F.try_element_at("cells", i + 1))))
    keys = F.struct(*[field(F.col("header"), F.col("cells"), h).alias(n) for h, n in PRODUCT_KEYS])
    p = p.select("fund", "year", "half", keys.alias("keys"), numbers.alias("numbers"))
    head, tail = (p.where(F.col("half") == half).select(*[F.col(c).alias(f"{half}_{c}") for c in ("fund", "year", "keys", "numbers")])
                  for half in ("head", "tail"))
    cond = ((F.col("head_fund") == F.col("tail_fund")) & (F.col("head_year") == F.col("tail_year"))
            & F.col("head_keys.cip13").eqNullSafe(F.col("tail_keys.cip13")) & F.col("head_keys.rate").eqNullSafe(F.col("tail_keys.rate")))
    j = head.join(tail, cond, "full_outer").select(
        *[F.coalesce(f"head_{c}", f"tail_{c}").alias(c) for c in ("fund", "year", "keys")], "head_numbers", "tail_numbers")
    value = lambda i: F.coalesce(F.get("head_numbers", F.lit(i)), F.get("tail_numbers", F.lit(i)))
    return j.select("fund", F.col("year").cast("int").alias("year"), "keys.*",
                    *[value(i).alias(c) for i, c in enumerate(WIDE_MEASURE_COLUMNS)])


def product_long(rows: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Every product data row's measures unpivoted, each half on its own, repeats kept."""
    p = product_rows(rows, years)
    return p.select("fund", F.col("year").cast("int").alias("year"), "half", "row_num",
                    *PRODUCT_KEY_NAMES, F.explode("measures").alias("m")) \
        .select("fund", "year", "half", "row_num", *PRODUCT_KEY_NAMES,
                F.col("m.measure").alias("measure"), F.col("m.month").alias("month"),
                parse_number(F.col("m.text")).alias("value"))


def product_join_fanout(rows: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Size of the head-tail join of product rows on their ATC5 class, per fund, year and class.

    Joining halves on the class code pairs every head product of a class with
    every tail product of it; this reports how many pairs that would make
    (``head_rows * tail_rows``) without producing them.
    """
    p = product_rows(rows, years)
    counts = p.groupBy("fund", "year", "code_atc5").agg(
        F.count_if(F.col("half") == "head").cast("long").alias("head_rows"),
        F.count_if(F.col("half") == "tail").cast("long").alias("tail_rows"))
    return counts.select("fund", F.col("year").cast("int").alias("year"), "code_atc5", "head_rows",
                         "tail_rows", (F.col("head_rows") * F.col("tail_rows")).alias("pairs"))


# The first and the last month of each half of the year.
HALF_BOUNDS = {"head": (1, 6), "tail": (7, 12)}


def product_halves(rows: DataFrame) -> DataFrame:
    """``(fund, year, half)`` of every product sheet, with ``period``, a number that rises with time."""
    sheets = with_sheet_attributes(rows.select("workbook", "sheet").distinct())
    return (sheets.where((F.col("kind") == "cip13") & F.col("half").isNotNull()).select("fund", "year", "half").distinct()
            .withColumn("period", 2 * F.col("year") + (F.col("half") == "tail").cast("int")))


def registry_history(rows: DataFrame) -> DataFrame:
    """When each product was listed under which name, classes and rate.

    An entry is a fund with one combination of the ten descriptive cells, as
    given.  It has one row for every unbroken run of half-years that list it;
    a half-year without a product sheet breaks no run.  ``is_current`` tells
    whether the run reaches the fund's last half-year.
    """
    halves = product_halves(rows)
    # A fund has two half-years a year, so these windows stay small.
    by_fund = Window.partitionBy("fund")
    calendar = halves.select("fund", "period", F.row_number().over(by_fund.orderBy("period")).alias("place"),
                             F.count(F.lit(1)).over(by_fund).alias("places"))
    entry = ["fund", *PRODUCT_KEY_NAMES]
    listed = product_rows(rows).where(F.col("half").isNotNull()).select(
        *entry, (2 * F.col("year") + (F.col("half") == "tail").cast("int")).alias("period")).distinct()
    # Places of an unbroken run rise as fast as their number in the entry's list.
    run = F.col("place") - F.row_number().over(Window.partitionBy(*entry).orderBy("place"))
    runs = listed.join(calendar, ["fund", "period"]).withColumn("run", run).groupBy(*entry, "run").agg(
        F.min("period").alias("first"), F.max("period").alias("last"), F.max(F.col("place") == F.col("places")).alias("is_current"))

    def month(period: str, edge: int) -> Column:
        number = F.when(F.col(period) % 2 == 0, HALF_BOUNDS["head"][edge]).otherwise(HALF_BOUNDS["tail"][edge])
        return F.make_date(F.floor(F.col(period) / 2).cast("int"), number, F.lit(1))

    return runs.select(*entry, month("first", 0).alias("valid_from"), F.last_day(month("last", 1)).alias("valid_to"), "is_current")


def cost_drivers(rows: DataFrame) -> DataFrame:
    """Each drug class's change of reimbursed spending from year to year, in four parts that add up to it.

    A product's change is ``launched`` if only the later year has boxes,
    ``withdrawn`` if only the earlier one has.  Otherwise ``volume`` is the
    change of its boxes at the earlier year's cost per box, and ``unit_cost``
    the rest.  Years count if they and the year before have product sheets of
    both halves.  Repeated rows of a sheet count once.
    """
    p = distinct_product_rows(rows).withColumns({
        "code_atc2": field(F.col("header"), F.col("cells"), "Code ATC2"), "cip13": field(F.col("header"), F.col("cells"), "CIP13"),
        "measures": measure_cells(F.col("slots"), F.col("cells"))})
    total = lambda name: F.aggregate(
        F.filter("measures", lambda m: m["measure"] == name), F.lit(0.0), lambda s, m: s + F.coalesce(parse_number(m["text"]), F.lit(0.0)))
    product = ["fund", "code_atc2", "cip13"]
    yearly = p.groupBy(*product, "year").agg(F.sum(total("boxes")).alias("boxes"), F.sum(total("amount")).alias("amount"))

    complete = product_halves(rows).groupBy("fund", "year").agg(F.count(F.lit(1)).alias("halves")).where("halves = 2").select("fund", "year")
    pairs = complete.join(complete.select("fund", (F.col("year") + 1).alias("year")), ["fund", "year"])
    # Every year of a product is the later one of its own change and the earlier one of the next.
    sides = yearly.select(*product, "boxes", "amount", F.explode(F.array(
        F.struct(F.col("year"), F.lit(1).alias("side")), F.struct((F.col("year") + 1).alias("year"), F.lit(0).alias("side")))).alias("s")).select(
        *product, "boxes", "amount", "s.*").join(pairs, ["fund", "year"], "left_semi")
    side = lambda c, n: F.coalesce(F.sum(F.when(F.col("side") == n, F.col(c))), F.lit(0.0))
    change = sides.groupBy(*product, "year").agg(
        side("boxes", 0).alias("q0"), side("boxes", 1).alias("q1"), side("amount", 0).alias("a0"), side("amount", 1).alias("a1"))
    whole = F.col("a1") - F.col("a0")
    launched, withdrawn = (F.col("q1") > 0) & ~(F.col("q0") > 0), (F.col("q0") > 0) & ~(F.col("q1") > 0)
    volume = F.when(F.col("q0") == 0, 0.0).otherwise((F.col("q1") - F.col("q0")) * F.col("a0") / F.nullif("q0", F.lit(0.0)))
    parts = {"launched": F.when(launched, whole), "withdrawn": F.when(withdrawn, whole),
             "volume": F.when(~launched & ~withdrawn, volume), "unit_cost": F.when(~launched & ~withdrawn, whole - volume)}
    figures = {"amount_before": F.col("a0"), "amount_after": F.col("a1"), "change": whole} | parts
    return change.groupBy("fund", "code_atc2", F.col("year").cast("int").alias("year")).agg(
        *[F.round(F.coalesce(F.sum(value), F.lit(0.0)), 4).alias(name) for name, value in figures.items()])


#: A product's presentation: its name from the first digit after white space on.
PRESENTATION = r"(?Us)\s([0-9].*)$"


def substitution(rows: DataFrame) -> DataFrame:
    """What each substance would have cost less as its cheapest equivalent.

    Products are equivalent if fund, year, ATC5 code, rate and presentation
    agree; case and repeated white space of the presentation don't matter.
    Only months with both boxes and an amount count, and only products with
    boxes.  Repeated rows of a sheet count once.
    """
    month = lambda name: F.filter(measure_cells(F.col("slots"), F.col("cells")), lambda m: m["measure"] == name)
    number = lambda cells: F.map_from_entries(F.transform(F.array_distinct(cells["month"]), lambda d: F.struct(
        d, parse_number(F.get(F.filter(cells, lambda m: m["month"] == d), 0)["text"]))))
    p = distinct_product_rows(rows).select(
        "fund", "year", *[field(F.col("header"), F.col("cells"), h).alias(n) for h, n in PRODUCT_KEYS if n in ("code_atc5", "rate", "cip13", "produit")],
        number(month("boxes")).alias("boxes"), number(month("amount")).alias("amount"))
    both = F.filter(F.map_keys("boxes"), lambda d: F.element_at("boxes", d).isNotNull() & F.element_at("amount", d).isNotNull())
    total = lambda name: F.aggregate(both, F.lit(0.0), lambda s, d: s + F.element_at(name, d))
    product = ["fund", "year", "code_atc5", "rate", "cip13", "produit"]
    yearly = p.groupBy(*product).agg(F.sum(total("boxes")).alias("b"), F.sum(total("amount")).alias("a")).where("b > 0")

    presentation = F.regexp_extract(F.lower("produit"), PRESENTATION, 1)
    yearly = yearly.withColumns({"presentation": F.regexp_replace(presentation, r"(?U)\s+", " "), "unit": F.col("a") / F.col("b")})
    # Equivalents of one presentation are a handful of products.
    cheapest = F.min("unit").over(Window.partitionBy("fund", "year", "code_atc5", "rate", "presentation"))
    comparable = F.coalesce(F.col("presentation") != "", F.lit(False)) & F.col("code_atc5").isNotNull()
    saving = F.when(comparable, F.greatest(F.col("a") - F.col("b") * cheapest, F.lit(0.0))).otherwise(0.0)
    return yearly.withColumn("saving", saving).groupBy("fund", F.col("year").cast("int").alias("year"), "code_atc5").agg(
        F.count(F.lit(1)).alias("n_products"), F.round(F.sum("a"), 4).alias("amount"), F.round(F.sum("saving"), 4).alias("saving"))


# ---------------------------------------------------------------- checks

def pair_inventory(rows: DataFrame) -> DataFrame:
    """Which halves carry each report sheet, with their data-row counts."""
    r = with_sheet_attributes(rows).where(F.col("kind").isNotNull())
    per_sheet = r.groupBy("fund", "year", "kind", "half", "workbook", "sheet").agg(
        F.max("row_num").alias("_last"), F.count_if(F.col("row_num") > HEADER_ROW).alias("_after"))
    per_sheet = per_sheet.withColumn(
        "_data", F.col("_after") - F.when(F.col("_last") > HEADER_ROW, F.lit(1)).otherwise(F.lit(0)))
    agg = per_sheet.groupBy("fund", "year", "kind").agg(
        F.max(F.col("half") == "head").alias("has_head"),
        F.max(F.col("half") == "tail").alias("has_tail"),
        F.sum(F.when(F.col("half") == "head", F.col("_data"))).cast("long").alias("head_rows"),
        F.sum(F.when(F.col("half") == "tail", F.col("_data"))).cast("long").alias("tail_rows"))
    return agg.select("fund", F.col("year").cast("int").alias("year"), "kind",
                      F.coalesce("has_head", F.lit(False)).alias("has_head"),
                      F.coalesce("has_tail", F.lit(False)).alias("has_tail"),
                      (F.coalesce("has_head", F.lit(False)) & F.coalesce("has_tail", F.lit(False)))
                      .alias("complete"), "head_rows", "tail_rows")


def half_alignment(rows: DataFrame, levels: list[str] = CLASS_LEVELS) -> DataFrame:
    """Positions where the head and tail class sheets disagree on code or rate, or one side is missing."""
    c = _class_rows(rows, levels, None).withColumn("code", ustrip(F.col("code")))
    complete = complete_pairs(rows, levels).withColumnRenamed("kind", "level")
    c = c.join(complete, ["fund", "year", "level"], "left_semi")
    head = c.where(F.col("half") == "head").select(
        "fund", "year", "level", "pos", F.col("code").alias("head_code"), F.col("rate").alias("head_rate"),
        F.lit(True).alias("_h"))
    tail = c.where(F.col("half") == "tail").select(
        "fund", "year", "level", "pos", F.col("code").alias("tail_code"), F.col("rate").alias("tail_rate"),
        F.lit(True).alias("_t"))
    j = head.join(tail, ["fund", "year", "level", "pos"], "full_outer")
    differs = (F.col("_h").isNull() | F.col("_t").isNull()
               | ~F.col("head_code").eqNullSafe(F.col("tail_code"))
               | ~F.col("head_rate").eqNullSafe(F.col("tail_rate")))
    return j.where(differs).select("fund", F.col("year").cast("int").alias("year"), "level",
                                   F.col("pos").cast("long").alias("position"),
                                   "head_code", "tail_code", "head_rate", "tail_rate")


def class_product_gaps(rows: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """ATC5 class rows against the sums of their products' rows, per month and measure."""
    cls = data_rows(rows, kinds=["atc5"])
    cls = cls.select("fund", ustrip(field(F.col("header"), F.col("cells"), "Code ATC5")).alias("code"),
                     field(F.col("header"), F.col("cells"), RATE_HEADER).alias("rate"),
                     measure_cells(F.col("slots"), F.col("cells")).alias("measures"))
    cls = cls.where(F.col("code").isNotNull() & (F.length("code") == LEVEL_CODE_LENGTH["atc5"]))
    prod = product_rows(rows).select("fund", F.col("code_atc5").alias("code"), "rate", "measures")

    def sums(df: DataFrame, name: str) -> DataFrame:
        long = df.select("fund", "code", "rate", F.explode("measures").alias("m")).select(
            "fund", "code", "rate", F.col("m.measure").alias("measure"), F.col("m.month").alias("month"),
            parse_number(F.col("m.text")).alias("v"))
        return long.groupBy("fund", "month", "code", "rate", "measure").agg(F.sum("v").alias(name))

    keys = ["fund", "month", "code", "rate", "measure"]
    a, b = sums(cls, "class_value"), sums(prod, "product_value")
    cond = [a[k].eqNullSafe(b[k]) for k in keys]
    j = a.join(b, cond, "full_outer").select(
        *[F.coalesce(a[k], b[k]).alias(k) for k in keys], "class_value", "product_value")
    diff = F.col("class_value") - F.col("product_value")
    one_null = F.col("class_value").isNull() != F.col("product_value").isNull()
    return j.where(one_null | (F.abs(diff) > tolerance)).withColumn("diff", diff)


def header_validation(rows: DataFrame) -> DataFrame:
    """Per sheet: kind, header length, measure headers found, other headers, and whether all is right."""
    sheets = with_sheet_attributes(rows.select("workbook", "sheet").distinct())
    headers = (rows.where(F.col("row_num") == HEADER_ROW)
               .select("workbook", "sheet", F.col("cells").alias("header"))
               .dropDuplicates(["workbook", "sheet"]))
    meta = sheets.join(headers, ["workbook", "sheet"], "left")
    h = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    n_keys = F.when(F.col("kind") == "cip13", F.lit(len(PRODUCT_KEYS))).otherwise(F.lit(3))
    later = F.slice(h, n_keys + 1, F.greatest(F.size(h) - n_keys, F.lit(0)))

    def is_measure(x: Column) -> Column:
        return F.coalesce(x.rlike(_MEASURE_HEADER_VALID_MONTH), F.lit(False))

    measures = F.filter(later, is_measure)
    bad = F.filter(later, lambda x: ~is_measure(x))
    key_ok = None
    for lvl in CLASS_LEVELS:
        cond = (F.col("kind") == lvl) & (F.slice(h, 1, 3) == F.array(*[F.lit(x) for x in class_key_headers(lvl)]))
        key_ok = cond if key_ok is None else key_ok | cond
    key_ok = key_ok | ((F.col("kind") == "cip13")
                       & (F.slice(h, 1, len(PRODUCT_KEYS)) == F.array(*[F.lit(x) for x, _ in PRODUCT_KEYS])))
    expected = F.when(F.col("half") == "head", _expected_measures(F.col("year"), HALF_MONTHS["head"])) \
        .when(F.col("half") == "tail", _expected_measures(F.col("year"), HALF_MONTHS["tail"]))
    months_ok = F.coalesce(F.array_sort(measures) == F.array_sort(expected), F.lit(False))
    ok = F.coalesce(key_ok, F.lit(False)) & (F.size(bad) == 0) & months_ok
    return meta.select("workbook", "sheet", "kind", F.size(h).cast("int").alias("n_cells"),
                       F.size(measures).cast("int").alias("n_measures"), bad.alias("bad_headers"),
                       ok.alias("ok"))


def _expected_measures(year: Column, months: list[int]) -> Column:
    items = []
    for label in MEASURES:
        for mm in months:
            items.append(F.concat(F.lit(label + " "), year.cast("string"), F.lit(f"-{mm:02d}")))
    return F.array(*items)


def header_records(rows: DataFrame) -> DataFrame:
    """Every cell after the header row paired with its header, by position."""
    meta = sheet_meta(rows)
    body = rows.where(F.col("row_num") > HEADER_ROW).join(
        meta.where(F.col("header").isNotNull()).select("workbook", "sheet", "header"), ["workbook", "sheet"])
    return body.select("workbook", "sheet", "row_num", "cells",
                       F.posexplode("header").alias("col_pos", "column")).select(
        "workbook", "sheet", "row_num", F.col("col_pos").cast("int").alias("col_pos"), "column",
        F.try_element_at(F.col("cells"), F.col("col_pos") + 1).alias("value"))


def footer_rows(rows: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` last rows of every sheet; ``from_end`` is 1 for the last row."""
    if n < 1:
        raise ValueError("n must be at least 1")
    last = rows.groupBy("workbook", "sheet").agg(F.max("row_num").alias("_last"))
    j = rows.join(last, ["workbook", "sheet"]).withColumn(
        "from_end", (F.col("_last") - F.col("row_num") + 1).cast("int"))
    return j.where(F.col("from_end") <= n).select("workbook", "sheet", "row_num", "cells", "from_end")


def preview_rows(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows after the header of every sheet; ``position`` 1 is the first."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return rows.where(F.col("row_num").between(HEADER_ROW + 1, HEADER_ROW + n)).select(
        "workbook", "sheet", "row_num", "cells", (F.col("row_num") - HEADER_ROW).cast("int").alias("position"))


def product_bad_ids(rows: DataFrame) -> DataFrame:
    """Product rows whose CIP13 cell is missing, empty or not purely decimal digits."""
    p = product_rows(rows)
    return p.where(~all_digits(F.col("cip13"))).select("workbook", "sheet", "row_num", "cip13")


def product_null_cells(rows: DataFrame) -> DataFrame:
    """Product rows with NULL or absent cells under the header, and how many."""
    d = data_rows(rows, kinds=["cip13"])
    n_null = F.size(F.filter(F.sequence(F.lit(1), F.greatest(F.size("header"), F.lit(1))),
                             lambda i: (i <= F.size("header")) & F.try_element_at(F.col("cells"), i).isNull()))
    return d.select("workbook", "sheet", "row_num", n_null.cast("int").alias("n_null")).where(F.col("n_null") >= 1)


def to_cip13_number(c: Column) -> Column:
    """CIP13 text to an integer when, stripped, it is one or more ASCII digits; else NULL."""
    s = ustrip(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("long"))


# ---------------------------------------------------------------- jobs

def class_monthly_facts(spark: SparkSession, tables_dir: str, years: list[int] = YEARS,
                        levels: list[str] = CLASS_LEVELS, output_dir: str | None = None) -> DataFrame:
    """Build the monthly class facts; write one CSV per level and the list of skipped halves.

    The facts are written once as Parquet (cutting the lineage), the CSV files
    are written from that copy, and the copy is returned.
    """
    rows = read_sheet_rows(spark, tables_dir)
    target = output_dir or fresh_output_dir(spark, "class_monthly_facts")
    class_facts(rows, levels, years).write.mode("errorifexists").parquet(f"{target}/facts")
    facts = spark.read.parquet(f"{target}/facts")
    missing_halves(rows, levels, years).write.mode("errorifexists").parquet(f"{target}/skipped")
    write_level_csv(facts, f"{target}/csv", levels)
    return facts


# Column names of the exported CSV files, in order, for a level's digit n.
def csv_columns(n: str) -> list[tuple[str, str]]:
    return [("code", f"Code_ATC{n}"), ("label", f"Libelle_ATC{n}"), ("rate", "Taux_de_remboursement"),
            ("month", "date"), ("base", "Base_de_remboursement"), ("amount", "Montant_remboursé"),
            ("boxes", "Nombre_de_boites_remboursées")]


def write_level_csv(facts: DataFrame, root: str, levels: list[str] = CLASS_LEVELS) -> None:
    """One CSV output per level, with a header row and the export's column names.

    Output folders are ``{root}/{level}/fund=<fund>/``.  Text holding a comma,
    quote or line break is quoted with doubled quotes; NULL is an empty field
    and empty text is ``""``.  The facts of a fund go to few tasks first, as
    every task writes a file for each fund it has.
    """
    def write_level(lvl: str) -> None:
        cols = [F.col(src).alias(dst) for src, dst in csv_columns(lvl[-1])]
        write_csv(facts.where(F.col("level") == lvl).select("fund", *cols).hint("rebalance", "fund"), f"{root}/{lvl}",
                  partition_by=["fund"])

    # the levels are independent jobs over the same written facts; run them side by side
    with ThreadPoolExecutor(max_workers=max(1, len(levels))) as pool:
        list(pool.map(write_level, levels))


def read_level_csv(spark: SparkSession, root: str, levels: list[str] = CLASS_LEVELS) -> DataFrame:
    """Read the per-level CSV outputs back into the fact columns."""
    frames, sources = [], {}
    for lvl in levels:
        names = csv_columns(lvl[-1])
        schema = ", ".join(f"`{dst}` {'date' if src == 'month' else 'double' if src in ('base', 'amount', 'boxes') else 'string'}"
                           for src, dst in names)
        df = (spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true")
              .schema(schema + ", fund string").csv(f"{root}/{lvl}"))
        # Without the level in their names, the columns of all levels are the same.
        level_name = f"_ATC{lvl[-1]}"
        sources |= {dst.removesuffix(level_name): src for src, dst in names}
        frames.append(move_column(trim_header_suffix(df, level_name), "fund", 0).withColumn("level", F.lit(lvl)))
    return rename_columns(union_aligned(frames), sources).select(*FACT_COLUMNS)


def class_facts_csv_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the class facts as per-level CSV and return the rows read back from the files."""
    target = output_dir or fresh_output_dir(spark, "class_facts_csv_export")
    class_monthly_facts(spark, tables_dir, output_dir=target)
    return read_level_csv(spark, f"{target}/csv")


def class_facts_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_facts_by_key(read_sheet_rows(spark, tables_dir))


def class_monthly_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_long(read_sheet_rows(spark, tables_dir))


def product_wide_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the wide product table, write one CSV per year, return the written rows."""
    target = output_dir or fresh_output_dir(spark, "product_wide_table")
    product_wide(read_sheet_rows(spark, tables_dir)).write.mode("errorifexists").parquet(f"{target}/table")
    table = spark.read.parquet(f"{target}/table")
    write_csv(table, f"{target}/csv", partition_by=["year"])
    return table


def product_export_parquet(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The wide product table with CIP13 as an integer, written as Parquet and read back."""
    target = output_dir or fresh_output_dir(spark, "product_export_parquet")
    wide = product_wide(read_sheet_rows(spark, tables_dir))
    wide.withColumn("cip13", to_cip13_number(F.col("cip13"))).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def product_monthly_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_long(read_sheet_rows(spark, tables_dir))


def product_registry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry_history(read_sheet_rows(spark, tables_dir))


def class_cost_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_drivers(read_sheet_rows(spark, tables_dir))


def substitution_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return substitution(read_sheet_rows(spark, tables_dir))


def class_rows_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_class_rows(read_sheet_rows(spark, tables_dir))


def product_join_fanout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_join_fanout(read_sheet_rows(spark, tables_dir))


def workbook_pair_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_inventory(read_sheet_rows(spark, tables_dir))


def half_alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return half_alignment(read_sheet_rows(spark, tables_dir))


def product_class_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_product_gaps(read_sheet_rows(spark, tables_dir))


def sheet_header_validation(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate every sheet header; the sheets that fail are written out as rejected."""
    target = output_dir or fresh_output_dir(spark, "sheet_header_validation")
    header_validation(read_sheet_rows(spark, tables_dir)).write.mode("errorifexists").parquet(f"{target}/all")
    result = spark.read.parquet(f"{target}/all")
    result.where(~F.col("ok")).write.mode("errorifexists").parquet(f"{target}/rejected")
    return result


def sheet_header_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_records(read_sheet_rows(spark, tables_dir))


def sheet_footer_rows(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    return footer_rows(read_sheet_rows(spark, tables_dir), n)


def sheet_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return preview_rows(read_sheet_rows(spark, tables_dir), n)


def product_id_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_bad_ids(read_sheet_rows(spark, tables_dir))


def product_rows_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_null_cells(read_sheet_rows(spark, tables_dir))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the ``sheet_rows`` table stating what the jobs return;
# the tests compare the Spark jobs with them.

_SHEET_BASE_SQL = r"""
r AS (
  SELECT *, split_part(workbook, '/', 1) AS fund,
         nullif(regexp_extract(workbook, '^([^/]*)/(\d{4})_(head|tail)\.xlsx$', 3), '') AS half,
         TRY_CAST(regexp_extract(sheet, '^(\d{4})_(atc[2-5]|cip13)_100_non_100$', 1) AS INTEGER) AS year,
         nullif(regexp_extract(sheet, '^(\d{4})_(atc[2-5]|cip13)_100_non_100$', 2), '') AS kind
  FROM sheet_rows),
meta AS (
  SELECT workbook, sheet, max(row_num) AS last_row,
         max(CASE WHEN row_num = 5 THEN cells END) AS header
  FROM r GROUP BY workbook, sheet),
d AS (
  SELECT r.*, m.header, r.row_num - 6 AS pos
  FROM r JOIN meta m USING (workbook, sheet)
  WHERE r.row_num > 5 AND r.row_num < m.last_row),
cls AS (
  SELECT fund, year, kind AS level, half, row_num, pos, header, cells,
         cells[list_position(header, 'Code ATC' || right(kind, 1))] AS code,
         cells[list_position(header, 'Libellé ATC' || right(kind, 1))] AS label,
         cells[list_position(header, 'Taux de remboursement')] AS rate
  FROM d WHERE kind IN ('atc2', 'atc3', 'atc4', 'atc5'))
"""

# Measure cells of a row: one row per header position holding ``<measure> YYYY-MM``.
_MEASURE_EXPAND_SQL = r"""
  SELECT x.*, i,
         CASE regexp_extract(header[i], '^(Base de remboursement|Nombre de boites remboursées|Montant remboursé) (\d{4})-(\d{2})$', 1)
              WHEN 'Base de remboursement' THEN 'base'
              WHEN 'Nombre de boites remboursées' THEN 'boxes'
              WHEN 'Montant remboursé' THEN 'amount' END AS measure,
         TRY_CAST(regexp_extract(header[i], '(\d{4})-(\d{2})$', 1) || '-' ||
                  regexp_extract(header[i], '(\d{4})-(\d{2})$', 2) || '-01' AS DATE) AS month,
         cells[i] AS text
  FROM {src} x, range(1, len(x.header) + 1) t(i)
  WHERE regexp_full_match(header[i], '(Base de remboursement|Nombre de boites remboursées|Montant remboursé) \d{4}-\d{2}')
"""

_NUMBER_SQL = r"""CASE WHEN regexp_full_match(regexp_replace(text, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g'),
                    '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
       THEN TRY_CAST(regexp_replace(text, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS DOUBLE) END"""

_STRIP_CODE_SQL = r"regexp_replace(code, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')"

CLASS_MONTHLY_FACTS_SQL = "WITH " + _SHEET_BASE_SQL + r""",
head AS (SELECT * FROM cls WHERE half = 'head'),
tail AS (SELECT * FROM cls WHERE half = 'tail'),
pairs AS (
  SELECT h.fund, h.level, """ + _STRIP_CODE_SQL.replace("code", "h.code") + r""" AS code, h.label, h.rate,
         h.header AS h_header, h.cells AS h_cells, t.header AS t_header, t.cells AS t_cells
  FROM head h JOIN tail t ON h.fund = t.fund AND h.year = t.year AND h.level = t.level AND h.pos = t.pos),
valid AS (
  SELECT * FROM pairs
  WHERE code IS NOT NULL AND label IS NOT NULL AND rate IS NOT NULL
    AND length(code) = CASE level WHEN 'atc2' THEN 3 WHEN 'atc3' THEN 4 WHEN 'atc4' THEN 5 WHEN 'atc5' THEN 7 END),
sides AS (
  SELECT fund, level, code, label, rate, h_header AS header, h_cells AS cells FROM valid
  UNION ALL
  SELECT fund, level, code, label, rate, t_header AS header, t_cells AS cells FROM valid),
long AS (""" + _MEASURE_EXPAND_SQL.replace("{src}", "sides") + r"""),
vals AS (SELECT fund, level, code, label, rate, measure, month,
                round_even(""" + _NUMBER_SQL + r""" * 100, 0) / 100 AS value
         FROM long WHERE month IS NOT NULL)
SELECT fund, level, code, label, rate, month,
       sum(value) FILTER (WHERE measure = 'base') AS base,
       sum(value) FILTER (WHERE measure = 'boxes') AS boxes,
       sum(value) FILTER (WHERE measure = 'amount') AS amount
FROM vals WHERE value IS NOT NULL
GROUP BY fund, level, code, label, rate, month
"""

CLASS_FACTS_KEYED_SQL = "WITH " + _SHEET_BASE_SQL + r""",
complete AS (
  SELECT fund, year, kind FROM (SELECT DISTINCT fund, year, kind, half FROM r
                                WHERE kind IN ('atc2', 'atc3', 'atc4', 'atc5'))
  GROUP BY fund, year, kind HAVING count(*) FILTER (WHERE half = 'head') > 0
                              AND count(*) FILTER (WHERE half = 'tail') > 0),
rows_ AS (
  SELECT c.fund, c.level, """ + _STRIP_CODE_SQL.replace("code", "c.code") + r""" AS code, c.label, c.rate,
         c.header, c.cells
  FROM cls c JOIN complete k ON c.fund = k.fund AND c.year = k.year AND c.level = k.kind),
valid AS (
  SELECT * FROM rows_
  WHERE code IS NOT NULL AND label IS NOT NULL AND rate IS NOT NULL
    AND length(code) = CASE level WHEN 'atc2' THEN 3 WHEN 'atc3' THEN 4 WHEN 'atc4' THEN 5 WHEN 'atc5' THEN 7 END),
long AS (""" + _MEASURE_EXPAND_SQL.replace("{src}", "valid") + r"""),
vals AS (SELECT fund, level, code, label, rate, measure, month,
                round_even(""" + _NUMBER_SQL + r""" * 100, 0) / 100 AS value
         FROM long WHERE month IS NOT NULL)
SELECT fund, level, code, label, rate, month,
       sum(value) FILTER (WHERE measure = 'base') AS base,
       sum(value) FILTER (WHERE measure = 'boxes') AS boxes,
       sum(value) FILTER (WHERE measure = 'amount') AS amount
FROM vals WHERE value IS NOT NULL
GROUP BY fund, level, code, label, rate, month
"""

CLASS_MONTHLY_LONG_SQL = "WITH " + _SHEET_BASE_SQL + r""",
head AS (SELECT * FROM cls WHERE half = 'head'),
tail AS (SELECT * FROM cls WHERE half = 'tail'),
pairs AS (
  SELECT h.fund, h.level, h.row_num AS row_pos, h.code, h.label, h.rate,
         h.header AS h_header, h.cells AS h_cells, t.header AS t_header, t.cells AS t_cells
  FROM head h JOIN tail t ON h.fund = t.fund AND h.year = t.year AND h.level = t.level AND h.pos = t.pos),
sides AS (
  SELECT fund, level, row_pos, code, label, rate, h_header AS header, h_cells AS cells FROM pairs
  UNION ALL
  SELECT fund, level, row_pos, code, label, rate, t_header AS header, t_cells AS cells FROM pairs),
long AS (""" + _MEASURE_EXPAND_SQL.replace("{src}", "sides") + r""")
SELECT fund, level, CAST(year(month) AS INTEGER) AS year, row_pos, code, label, rate,
       CASE measure WHEN 'base' THEN 'Base_de_remboursement'
                    WHEN 'boxes' THEN 'Nombre_de_boites_remboursées'
                    ELSE 'Montant_remboursé' END AS measure,
       CAST(month(month) AS INTEGER) AS month_no, month,
       round_even(""" + _NUMBER_SQL + r""" * 100, 0) / 100 AS value
FROM long WHERE month IS NOT NULL
"""

PRODUCT_MONTHLY_FACTS_SQL = "WITH " + _SHEET_BASE_SQL + r""",
prod AS (
  SELECT fund, year, half, row_num, header, cells,
         cells[list_position(header, 'CIP13')] AS cip13,
         cells[list_position(header, 'NOM COURT')] AS nom_court,
         cells[list_position(header, 'PRODUIT')] AS produit,
         cells[list_position(header, 'Code EphMRA')] AS code_ephmra,
         cells[list_position(header, 'Classe EphMRA')] AS classe_ephmra,
         cells[list_position(header, 'Code ATC2')] AS code_atc2,
         cells[list_position(header, 'Libellé ATC2')] AS libelle_atc2,
         cells[list_position(header, 'Code ATC5')] AS code_atc5,
         cells[list_position(header, 'Libellé ATC5')] AS libelle_atc5,
         cells[list_position(header, 'Taux de remboursement')] AS rate
  FROM d WHERE kind = 'cip13'),
long AS (""" + _MEASURE_EXPAND_SQL.replace("{src}", "prod") + r""")
SELECT fund, year, half, row_num, cip13, nom_court, produit, code_ephmra, classe_ephmra, code_atc2,
       libelle_atc2, code_atc5, libelle_atc5, rate, measure, month, """ + _NUMBER_SQL + r""" AS value
FROM long WHERE month IS NOT NULL
"""

WORKBOOK_PAIR_INVENTORY_SQL = "WITH " + _SHEET_BASE_SQL + r""",
per_sheet AS (
  SELECT fund, year, kind, half,
         count(*) FILTER (WHERE row_num > 5) - CASE WHEN max(row_num) > 5 THEN 1 ELSE 0 END AS n_data
  FROM r WHERE kind IS NOT NULL GROUP BY fund, year, kind, half, workbook, sheet)
SELECT fund, year, kind,
       coalesce(bool_or(half = 'head'), false) AS has_head,
       coalesce(bool_or(half = 'tail'), false) AS has_tail,
       coalesce(bool_or(half = 'head'), false) AND coalesce(bool_or(half = 'tail'), false) AS complete,
       CAST(sum(n_data) FILTER (WHERE half = 'head') AS BIGINT) AS head_rows,
       CAST(sum(n_data) FILTER (WHERE half = 'tail') AS BIGINT) AS tail_rows
FROM per_sheet GROUP BY fund, year, kind
"""

HALF_ALIGNMENT_REPORT_SQL = "WITH " + _SHEET_BASE_SQL + r""",
complete AS (
  SELECT fund, year, kind FROM (SELECT DISTINCT fund, year, kind, half FROM r
                                WHERE kind IN ('atc2', 'atc3', 'atc4', 'atc5'))
  GROUP BY fund, year, kind HAVING count(*) FILTER (WHERE half = 'head') > 0
                              AND count(*) FILTER (WHERE half = 'tail') > 0),
c AS (SELECT cls.fund, cls.year, cls.level, cls.half, cls.pos,
             """ + _STRIP_CODE_SQL.replace("code", "cls.code") + r""" AS code, cls.rate
      FROM cls JOIN complete k ON cls.fund = k.fund AND cls.year = k.year AND cls.level = k.kind),
h AS (SELECT * FROM c WHERE half = 'head'),
t AS (SELECT * FROM c WHERE half = 'tail')
SELECT coalesce(h.fund, t.fund) AS fund, coalesce(h.year, t.year) AS year,
       coalesce(h.level, t.level) AS level, CAST(coalesce(h.pos, t.pos) AS BIGINT) AS position,
       h.code AS head_code, t.code AS tail_code, h.rate AS head_rate, t.rate AS tail_rate
FROM h FULL OUTER JOIN t ON h.fund = t.fund AND h.year = t.year AND h.level = t.level AND h.pos = t.pos
WHERE h.pos IS NULL OR t.pos IS NULL OR h.code IS DISTINCT FROM t.code OR h.rate IS DISTINCT FROM t.rate
"""

SHEET_HEADER_RECORDS_SQL = r"""
WITH meta AS (SELECT workbook, sheet, max(CASE WHEN row_num = 5 THEN cells END) AS header
              FROM sheet_rows GROUP BY workbook, sheet)
SELECT s.workbook, s.sheet, s.row_num, CAST(i - 1 AS INTEGER) AS col_pos, m.header[i] AS "column",
       s.cells[i] AS value
FROM sheet_rows s JOIN meta m USING (workbook, sheet), range(1, len(m.header) + 1) t(i)
WHERE s.row_num > 5 AND m.header IS NOT NULL
"""

SHEET_FOOTER_ROWS_SQL = r"""
SELECT workbook, sheet, row_num, cells, CAST(from_end AS INTEGER) AS from_end
FROM (SELECT *, row_number() OVER (PARTITION BY workbook, sheet ORDER BY row_num DESC) AS from_end
      FROM sheet_rows)
WHERE from_end <= 1
"""

SHEET_PREVIEW_SQL = r"""
SELECT workbook, sheet, row_num, cells, CAST(position AS INTEGER) AS position
FROM (SELECT *, row_number() OVER (PARTITION BY workbook, sheet ORDER BY row_num) AS position
      FROM sheet_rows WHERE row_num > 5)
WHERE position <= 5
"""

PRODUCT_ID_AUDIT_SQL = "WITH " + _SHEET_BASE_SQL + r"""
SELECT workbook, sheet, row_num, cip13
FROM (SELECT workbook, sheet, row_num, cells[list_position(header, 'CIP13')] AS cip13
      FROM d WHERE kind = 'cip13')
WHERE cip13 IS NULL OR NOT regexp_full_match(cip13, '\p{Nd}+')
"""

PRODUCT_ROWS_WITH_NULLS_SQL = "WITH " + _SHEET_BASE_SQL + r"""
SELECT workbook, sheet, row_num, n_null
FROM (SELECT workbook, sheet, row_num,
             CAST(len(list_filter(range(1, len(header) + 1), lambda i: cells[i] IS NULL)) AS INTEGER) AS n_null
      FROM d WHERE kind = 'cip13')
WHERE n_null >= 1
"""

PRODUCT_JOIN_FANOUT_SQL = "WITH " + _SHEET_BASE_SQL + r"""
SELECT fund, year, code_atc5, head_rows, tail_rows, head_rows * tail_rows AS pairs
FROM (SELECT fund, year, cells[list_position(header, 'Code ATC5')] AS code_atc5,
             count(*) FILTER (WHERE half = 'head') AS head_rows,
             count(*) FILTER (WHERE half = 'tail') AS tail_rows
      FROM d WHERE kind = 'cip13' GROUP BY ALL)
"""

PRODUCT_CLASS_RECONCILE_SQL = "WITH " + _SHEET_BASE_SQL + r""",
c5 AS (SELECT fund, """ + _STRIP_CODE_SQL.replace("code", "cells[list_position(header, 'Code ATC5')]") + r""" AS code,
              cells[list_position(header, 'Taux de remboursement')] AS rate, header, cells
       FROM d WHERE kind = 'atc5'),
cls_rows AS (SELECT * FROM c5 WHERE code IS NOT NULL AND length(code) = 7),
prod_rows AS (SELECT fund, cells[list_position(header, 'Code ATC5')] AS code,
                     cells[list_position(header, 'Taux de remboursement')] AS rate, header, cells
              FROM d WHERE kind = 'cip13'),
cls_long AS (""" + _MEASURE_EXPAND_SQL.replace("{src}", "cls_rows") + r"""),
prod_long AS (""" + _MEASURE_EXPAND_SQL.replace("{src}", "prod_rows") + r"""),
a AS (SELECT fund, month, code, rate, measure, sum(""" + _NUMBER_SQL + r""") AS class_value
      FROM cls_long WHERE month IS NOT NULL GROUP BY ALL),
b AS (SELECT fund, month, code, rate, measure, sum(""" + _NUMBER_SQL + r""") AS product_value
      FROM prod_long WHERE month IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(a.fund, b.fund) AS fund, coalesce(a.month, b.month) AS month,
             coalesce(a.code, b.code) AS code, coalesce(a.rate, b.rate) AS rate,
             coalesce(a.measure, b.measure) AS measure, class_value, product_value
      FROM a FULL OUTER JOIN b
        ON a.fund IS NOT DISTINCT FROM b.fund AND a.month IS NOT DISTINCT FROM b.month
       AND a.code IS NOT DISTINCT FROM b.code AND a.rate IS NOT DISTINCT FROM b.rate
       AND a.measure IS NOT DISTINCT FROM b.measure)
SELECT *, class_value - product_value AS diff FROM j
WHERE (class_value IS NULL) <> (product_value IS NULL) OR abs(class_value - product_value) > 0.01
"""

CLASS_ROWS_REJECTED_SQL = "WITH " + _SHEET_BASE_SQL + r""",
complete AS (
  SELECT fund, year, kind FROM (SELECT DISTINCT fund, year, kind, half FROM r
                                WHERE kind IN ('atc2', 'atc3', 'atc4', 'atc5'))
  GROUP BY fund, year, kind HAVING count(*) FILTER (WHERE half = 'head') > 0
                              AND count(*) FILTER (WHERE half = 'tail') > 0),
c AS (SELECT cls.*, """ + _STRIP_CODE_SQL.replace("code", "cls.code") + r""" AS scode,
             k.fund IS NOT NULL AS is_complete,
             EXISTS (SELECT 1 FROM cls o WHERE o.fund = cls.fund AND o.year = cls.year
                     AND o.level = cls.level AND o.pos = cls.pos AND o.half <> cls.half) AS has_partner
      FROM cls LEFT JOIN complete k ON cls.fund = k.fund AND cls.year = k.year AND cls.level = k.kind)
SELECT fund, year, level, half, row_num, scode AS code, label, rate, reason
FROM (SELECT *, CASE
        WHEN NOT is_complete THEN 'missing_half'
        WHEN NOT has_partner THEN 'no_partner'
        WHEN half = 'head' AND scode IS NULL THEN 'code_missing'
        WHEN half = 'head' AND length(scode) <> CASE level WHEN 'atc2' THEN 3 WHEN 'atc3' THEN 4
                                                        WHEN 'atc4' THEN 5 ELSE 7 END THEN 'code_length'
        WHEN half = 'head' AND label IS NULL THEN 'label_missing'
        WHEN half = 'head' AND rate IS NULL THEN 'rate_missing' END AS reason
      FROM c)
WHERE reason IS NOT NULL
"""
