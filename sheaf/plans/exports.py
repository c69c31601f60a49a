"""Audits of the monthly fact exports landed as CSV.

Each export file holds the monthly facts of one ATC level for one fund
(``{fund}/REMB_ATC{n}_2021_2024.csv``; ATC2 also has a later ``_bis``
version).  These jobs check what an analyst would otherwise eyeball: repeated
lines, missing cells, totals, malformed codes, hierarchy consistency between
levels and the difference between two export versions.

Every job aggregates with partial (map-side) aggregation first, so a single
file or class holding a large share of the lines never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.functions.text import matches_wildcard
from sheaf.session import fresh_output_dir
from sheaf.sources.tables import read_table

FACT_COLUMNS = ["code", "label", "rate", "month", "base", "amount", "boxes"]

# Expected code length at each ATC level (levels 2, 3, 4 and 5).
ATC_CODE_LENGTH = {2: 3, 3: 4, 4: 5, 5: 7}

# Lines per block when a running total is split into independent windows.
RUNNING_TOTAL_BLOCK = 1 << 20


def read_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fact_exports")


def fund_of(export_file: Column) -> Column:
    """The fund is the text before the first ``/`` of the file name."""
    return F.substring_index(export_file, "/", 1)


def level_of(export_file: Column) -> Column:
    """ATC level number taken from ``ATC{n}`` in the file name (NULL if absent)."""
    return F.regexp_extract(export_file, r"ATC(\d)", 1).try_cast("int")


def expected_code_length(level: Column) -> Column:
    expr = None
    for lvl, length in ATC_CODE_LENGTH.items():
        expr = (F.when(level == lvl, F.lit(length)) if expr is None
                else expr.when(level == lvl, F.lit(length)))
    return expr


def with_file_attributes(facts: DataFrame) -> DataFrame:
    """Add ``fund``, ``level`` and ``code_len_expected`` derived from the file name."""
    level = level_of(F.col("export_file"))
    return facts.withColumns({
        "fund": fund_of(F.col("export_file")),
        "level": level,
        "code_len_expected": expected_code_length(level),
    })


# ---------------------------------------------------------------- operators

def duplicate_counts(facts: DataFrame) -> DataFrame:
    """Lines per file and lines repeating an earlier one (line number ignored, NULL = NULL)."""
    copies = facts.groupBy("export_file", *FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return copies.groupBy("export_file").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum(F.col("n") - 1).cast("long").alias("duplicate_rows"),
    )


def null_counts_per_file(facts: DataFrame) -> DataFrame:
    """NULL cells per file and fact column, zeros included, with their share of lines."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(c) for c in FACT_COLUMNS]
    wide = facts.groupBy("export_file").agg(*aggs)
    long = wide.unpivot(["export_file", "n_rows"], FACT_COLUMNS, "column", "n_null")
    return long.select(
        "export_file", "column",
        F.col("n_null").cast("long").alias("n_null"),
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.lit(100.0) * F.col("n_null") / F.col("n_rows")).alias("pct"),
    )


def file_totals(facts: DataFrame) -> DataFrame:
    """Sum of the non-NULL amounts of each file, 0 when there is none."""
    return facts.groupBy("export_file").agg(
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"))


def hierarchy_totals(facts: DataFrame) -> DataFrame:
    """Per fund and top-level class, the total amount at each ATC level and their spread.

    A class is the first three characters of a code.  Each line contributes to
    every prefix of its code up to three characters, so a class that is itself
    shorter than three characters still collects every code it starts.
    """
    base = (with_file_attributes(facts)
            .where(F.col("export_file").rlike(r"(^|/)REMB_ATC\d_2021_2024\.csv\z") & F.col("code").isNotNull()
                   & F.col("level").isin(*ATC_CODE_LENGTH))
            .select("fund", "level", "code", "amount"))
    code_len = F.length("code")
    prefixes = base.select(
        "fund", "level", "amount",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(3), code_len))).alias("plen"),
        F.least(F.lit(3), code_len).alias("class_len"),
        "code",
    ).select(
        "fund", "level", "amount",
        F.expr("substring(code, 1, plen)").alias("prefix"),
        (F.col("plen") == F.col("class_len")).alias("is_class"),
    )
    sums = prefixes.groupBy("fund", "prefix").agg(
        F.max("is_class").alias("is_class"),
        *[F.sum(F.when(F.col("level") == lvl, F.col("amount"))).alias(f"total_atc{lvl}")
          for lvl in ATC_CODE_LENGTH],
    ).where("is_class")
    totals = [F.col(f"total_atc{lvl}") for lvl in ATC_CODE_LENGTH]
    return sums.select(
        "fund", F.col("prefix").alias("class"), *totals,
        (F.greatest(*totals) - F.least(*totals)).alias("spread"),
    )


def version_comparison(facts: DataFrame, old_name: str = "REMB_ATC2_2021_2024.csv",
                       new_name: str = "REMB_ATC2_2021_2024_bis.csv") -> DataFrame:
    """Line count and amount of two export versions per fund, with deltas."""
    name = F.substring_index(F.col("export_file"), "/", -1)
    tagged = (facts.where(name.isin(old_name, new_name))
              .select(fund_of(F.col("export_file")).alias("fund"),
                      (name == new_name).alias("is_new"), "amount"))
    agg = tagged.groupBy("fund").agg(
        F.count_if(~F.col("is_new")).cast("long").alias("old_rows"),
        F.count_if(F.col("is_new")).cast("long").alias("new_rows"),
        F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("amount"))), F.lit(0.0)).alias("old_amount"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("amount"))), F.lit(0.0)).alias("new_amount"),
    )
    return agg.select(
        "fund", "old_rows", "new_rows",
        (F.col("new_rows") - F.col("old_rows")).alias("delta_rows"),
        "old_amount", "new_amount",
        (F.col("new_amount") - F.col("old_amount")).alias("delta_amount"),
    )


def version_line_diff(facts: DataFrame, old_name: str = "REMB_ATC2_2021_2024.csv",
                      new_name: str = "REMB_ATC2_2021_2024_bis.csv", tolerance: float = 0.005) -> DataFrame:
    """Fact keys whose lines differ between two export versions of a fund.

    Per fund and key (code, label, rate, month; NULL equal to NULL), each
    version's line count and amount sum (NULL when no amount) are compared:
    ``added`` when only the new version has the key, ``removed`` when only the
    old one has it, ``changed`` when the line counts differ or the amounts
    differ by more than ``tolerance`` (or only one is NULL).  Both versions are
    aggregated per key before the comparison, so repeated lines never multiply.
    """
    name = F.substring_index(F.col("export_file"), "/", -1)
    keys = ["fund", "code", "label", "rate", "month"]
    tagged = (facts.where(name.isin(old_name, new_name))
              .select(fund_of(F.col("export_file")).alias("fund"), "code", "label", "rate", "month",
                      "amount", (name == new_name).alias("_new")))
    per_key = tagged.groupBy(*keys).agg(
        F.count_if(~F.col("_new")).cast("long").alias("old_lines"),
        F.count_if(F.col("_new")).cast("long").alias("new_lines"),
        F.sum(F.when(~F.col("_new"), F.col("amount"))).alias("old_amount"),
        F.sum(F.when(F.col("_new"), F.col("amount"))).alias("new_amount"))
    amount_differs = (F.col("old_amount").isNull() != F.col("new_amount").isNull()) | \
        (F.abs(F.col("old_amount") - F.col("new_amount")) > tolerance)
    status = (F.when(F.col("old_lines") == 0, F.lit("added"))
              .when(F.col("new_lines") == 0, F.lit("removed"))
              .when((F.col("old_lines") != F.col("new_lines")) | F.coalesce(amount_differs, F.lit(False)),
                    F.lit("changed")))
    return per_key.withColumn("status", status).where(F.col("status").isNotNull())


def malformed_code_counts(facts: DataFrame) -> DataFrame:
    """Lines per file, code and label whose code length differs from the level's."""
    df = with_file_attributes(facts)
    bad = df.where(F.col("code").isNotNull() & (F.length("code") != F.col("code_len_expected")))
    return bad.groupBy("export_file", "code", "label").agg(F.count(F.lit(1)).alias("n"))


def short_code_lines(facts: DataFrame) -> DataFrame:
    """Lines whose code is shorter than the file's level requires (repeats kept)."""
    df = with_file_attributes(facts)
    return (df.where(F.col("code").isNotNull() & (F.length("code") < F.col("code_len_expected")))
            .select("export_file", "line_no", *FACT_COLUMNS))


def prefix_totals(facts: DataFrame, prefix: str) -> DataFrame:
    """Total amount per file over codes starting with ``prefix`` (NULL when none)."""
    if not prefix:
        raise ValueError("prefix must be non-empty text")
    hit = F.col("code").startswith(prefix)
    return facts.groupBy("export_file").agg(
        F.sum(F.when(hit, F.col("amount"))).alias("total")
    ).select("export_file", F.lit(prefix).alias("prefix"), "total")


def label_totals_ranked(facts: DataFrame) -> DataFrame:
    """Amount per file and label, ranked from the largest (ties share a rank)."""
    totals = (facts.where(F.col("label").isNotNull())
              .groupBy("export_file", "label")
              .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total")))
    w = Window.partitionBy("export_file").orderBy(F.col("total").desc())
    return totals.withColumn("rank", F.rank().over(w).cast("long"))


def running_amount(facts: DataFrame, block: int = RUNNING_TOTAL_BLOCK) -> DataFrame:
    """Running total of amount per file, code and label in line order.

    Lines are cut into blocks of ``block`` line numbers.  The totals of earlier
    blocks are computed by an aggregation and added to a running sum inside each
    block, so no window ever holds more than one block of one group, however
    large a group is.
    """
    keys = ["export_file", "code", "label"]
    df = facts.select("export_file", "line_no", "code", "label", "amount") \
        .withColumn("_blk", F.floor(F.col("line_no") / F.lit(block)))
    block_sums = df.groupBy(*keys, "_blk").agg(F.sum("amount").alias("_bsum"))
    w_blocks = (Window.partitionBy(*keys).orderBy("_blk")
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = block_sums.select(
        *keys, "_blk", F.coalesce(F.sum("_bsum").over(w_blocks), F.lit(0.0)).alias("_offset"))
    w_in = (Window.partitionBy(*keys, "_blk").orderBy("line_no")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    inner = df.withColumn("_inner", F.sum("amount").over(w_in))
    cond = [inner[k].eqNullSafe(offsets[k]) for k in keys] + [inner["_blk"] == offsets["_blk"]]
    joined = inner.join(offsets, cond, "left")
    valid = (inner["amount"].isNotNull() & inner["code"].isNotNull() & inner["label"].isNotNull())
    return joined.select(
        inner["export_file"], inner["line_no"], inner["code"], inner["label"], inner["amount"],
        F.when(valid, F.coalesce(inner["_inner"], F.lit(0.0)) + offsets["_offset"]).alias("running"),
    )


def labels_in_order(facts: DataFrame) -> DataFrame:
    """Distinct labels of each file (NULL included) in order of first appearance."""
    firsts = facts.groupBy("export_file", "label").agg(F.min("line_no").alias("first_line"))
    w = Window.partitionBy("export_file").orderBy("first_line", F.col("label").asc_nulls_first())
    return firsts.withColumn("position", F.row_number().over(w).cast("long"))


def lines_matching(facts: DataFrame, pattern: str) -> DataFrame:
    """Lines whose whole code matches a ``%``/``_`` wildcard pattern (repeats kept)."""
    return facts.where(matches_wildcard("code", pattern, null_as_false=False)) \
        .select("export_file", "line_no", *FACT_COLUMNS)


def month_names(facts: DataFrame) -> DataFrame:
    """Year, month number and full English month name of each distinct month."""
    months = facts.where(F.col("month").isNotNull()).select("month").distinct()
    return months.select(
        "month",
        F.year("month").alias("year"),
        F.month("month").alias("month_no"),
        F.date_format("month", "MMMM").alias("month_name"),
    )


def file_checks(facts: DataFrame) -> DataFrame:
    """Repeats, NULL cells, total amount and malformed codes of each file, from one pass over its lines."""
    # Equal lines are counted once and then weighted, so one grouping serves all checks.
    lines = with_file_attributes(facts.groupBy("export_file", *FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    weight = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).cast("double")
    invalid = F.length("code") != F.col("code_len_expected")
    checks = {
        ("duplicate_rows", None): F.sum(F.col("n") - 1).cast("double"),
        **{("null_cells", c): weight(F.col(c).isNull()) for c in FACT_COLUMNS},
        ("total_amount", None): F.coalesce(F.sum(F.col("amount") * F.col("n")), F.lit(0.0)),
        ("invalid_codes", None): weight(invalid),
    }
    rows = F.array(*[F.struct(F.lit(check).alias("check"), F.lit(subject).cast("string").alias("subject"), value.alias("value"))
                     for (check, subject), value in checks.items()])
    return lines.groupBy("export_file").agg(rows.alias("rows")).select("export_file", F.inline("rows")).select(*AUDIT_COLUMNS)


AUDIT_COLUMNS = ["check", "export_file", "subject", "value"]


def audit_table(facts: DataFrame) -> DataFrame:
    """All audit checks as one ``(check, export_file, subject, value)`` table."""
    gaps = hierarchy_totals(facts).where(F.col("spread") != 0).select(
        F.lit("hierarchy_gap").alias("check"), F.col("fund").alias("export_file"),
        F.col("class").alias("subject"), F.col("spread").alias("value"))
    deltas = F.array(*[F.struct(F.lit(check).alias("check"), F.col(delta).cast("double").alias("value"))
                       for check, delta in (("version_rows", "delta_rows"), ("version_amount", "delta_amount"))])
    versions = version_comparison(facts).select(
        F.col("fund").alias("export_file"), F.lit(None).cast("string").alias("subject"), F.inline(deltas)).select(*AUDIT_COLUMNS)
    return file_checks(facts).unionByName(gaps).unionByName(versions)


# ---------------------------------------------------------------- jobs

def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_counts(read_exports(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_counts_per_file(read_exports(spark, tables_dir))


def global_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_totals(read_exports(spark, tables_dir))


def reconcile_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy_totals(read_exports(spark, tables_dir))


def compare_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_comparison(read_exports(spark, tables_dir))


def export_version_line_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_line_diff(read_exports(spark, tables_dir))


def invalid_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_code_counts(read_exports(spark, tables_dir))


def short_code_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return short_code_lines(read_exports(spark, tables_dir))


def prefix_total(spark: SparkSession, tables_dir: str, prefix: str = "R") -> DataFrame:
    return prefix_totals(read_exports(spark, tables_dir), prefix)


def group_sum_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_totals_ranked(read_exports(spark, tables_dir))


def group_cumsum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_amount(read_exports(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labels_in_order(read_exports(spark, tables_dir))


def code_prefix_rows(spark: SparkSession, tables_dir: str, pattern: str = "R%") -> DataFrame:
    return lines_matching(read_exports(spark, tables_dir), pattern)


def year_and_month_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return month_names(read_exports(spark, tables_dir))


def reimbursement_audit(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the audit table as Parquet and return it as read back."""
    target = output_dir or fresh_output_dir(spark, "reimbursement_audit")
    audit_table(read_exports(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- reference SQL
# Plain DuckDB statements over the ``fact_exports`` table stating what each job
# returns; the tests compare the Spark jobs with them.

_FILE_ATTRS = """
    SELECT *, split_part(export_file, '/', 1) AS fund,
           TRY_CAST(regexp_extract(export_file, 'ATC(\\d)', 1) AS INTEGER) AS level,
           CASE TRY_CAST(regexp_extract(export_file, 'ATC(\\d)', 1) AS INTEGER)
                WHEN 2 THEN 3 WHEN 3 THEN 4 WHEN 4 THEN 5 WHEN 5 THEN 7 END AS code_len_expected
    FROM fact_exports
"""

DUPLICATE_COUNT_SQL = """
SELECT export_file, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows
FROM (SELECT export_file, count(*) AS n FROM fact_exports
      GROUP BY export_file, code, label, rate, month, base, amount, boxes)
GROUP BY export_file
"""

NULL_COUNTS_SQL = """
WITH c AS (
  SELECT export_file, count(*) AS n_rows,
         count(*) - count(code) AS code, count(*) - count(label) AS label,
         count(*) - count(rate) AS rate, count(*) - count(month) AS month,
         count(*) - count(base) AS base, count(*) - count(amount) AS amount,
         count(*) - count(boxes) AS boxes
  FROM fact_exports GROUP BY export_file)
SELECT export_file, "column", CAST(n_null AS BIGINT) AS n_null, CAST(n_rows AS BIGINT) AS n_rows,
       100.0 * n_null / n_rows AS pct
FROM c UNPIVOT (n_null FOR "column" IN (code, label, rate, month, base, amount, boxes))
"""

GLOBAL_SUM_SQL = """
SELECT export_file, coalesce(sum(amount), 0.0) AS total_amount FROM fact_exports GROUP BY export_file
"""

RECONCILE_HIERARCHY_SQL = """
WITH f AS (""" + _FILE_ATTRS + """),
lines AS (SELECT * FROM f WHERE export_file NOT LIKE '%\\_bis.%' ESCAPE '\\'
          AND code IS NOT NULL AND level BETWEEN 2 AND 5),
classes AS (SELECT DISTINCT fund, substr(code, 1, 3) AS class FROM lines),
t AS (
  SELECT c.fund, c.class,
         sum(CASE WHEN l.level = 2 THEN l.amount END) AS total_atc2,
         sum(CASE WHEN l.level = 3 THEN l.amount END) AS total_atc3,
         sum(CASE WHEN l.level = 4 THEN l.amount END) AS total_atc4,
         sum(CASE WHEN l.level = 5 THEN l.amount END) AS total_atc5
  FROM classes c JOIN lines l ON l.fund = c.fund AND starts_with(l.code, c.class)
  GROUP BY c.fund, c.class)
SELECT fund, class, total_atc2, total_atc3, total_atc4, total_atc5,
       greatest(total_atc2, total_atc3, total_atc4, total_atc5)
         - least(total_atc2, total_atc3, total_atc4, total_atc5) AS spread
FROM t
"""

COMPARE_VERSIONS_SQL = """
WITH t AS (
  SELECT split_part(export_file, '/', 1) AS fund,
         split_part(export_file, '/', -1) = 'REMB_ATC2_2021_2024_bis.csv' AS is_new, amount
  FROM fact_exports
  WHERE split_part(export_file, '/', -1) IN ('REMB_ATC2_2021_2024.csv', 'REMB_ATC2_2021_2024_bis.csv'))
SELECT fund,
       CAST(count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS old_rows,
       CAST(count(*) FILTER (WHERE is_new) AS BIGINT) AS new_rows,
       CAST(count(*) FILTER (WHERE is_new) - count(*) FILTER (WHERE NOT is_new) AS BIGINT) AS delta_rows,
       coalesce(sum(amount) FILTER (WHERE NOT is_new), 0.0) AS old_amount,
       coalesce(sum(amount) FILTER (WHERE is_new), 0.0) AS new_amount,
       coalesce(sum(amount) FILTER (WHERE is_new), 0.0)
         - coalesce(sum(amount) FILTER (WHERE NOT is_new), 0.0) AS delta_amount
FROM t GROUP BY fund
"""

INVALID_CODE_COUNTS_SQL = """
SELECT export_file, code, label, count(*) AS n
FROM (""" + _FILE_ATTRS + """)
WHERE code IS NOT NULL AND length(code) <> code_len_expected
GROUP BY export_file, code, label
"""

SHORT_CODE_ROWS_SQL = """
SELECT export_file, line_no, code, label, rate, month, base, amount, boxes
FROM (""" + _FILE_ATTRS + """)
WHERE code IS NOT NULL AND length(code) < code_len_expected
"""

PREFIX_TOTAL_SQL = """
SELECT export_file, 'R' AS prefix, sum(CASE WHEN starts_with(code, 'R') THEN amount END) AS total
FROM fact_exports GROUP BY export_file
"""

GROUP_SUM_RANKED_SQL = """
SELECT export_file, label, total,
       rank() OVER (PARTITION BY export_file ORDER BY total DESC) AS rank
FROM (SELECT export_file, label, coalesce(sum(amount), 0.0) AS total
      FROM fact_exports WHERE label IS NOT NULL GROUP BY export_file, label)
"""

GROUP_CUMSUM_SQL = """
SELECT a.export_file, a.line_no, a.code, a.label, a.amount,
       CASE WHEN a.amount IS NULL OR a.code IS NULL OR a.label IS NULL THEN NULL
            ELSE (SELECT sum(b.amount) FROM fact_exports b
                  WHERE b.export_file = a.export_file AND b.code = a.code
                    AND b.label = a.label AND b.line_no <= a.line_no) END AS running
FROM fact_exports a
"""

DISTINCT_VALUES_SQL = """
SELECT export_file, label, first_line,
       row_number() OVER (PARTITION BY export_file ORDER BY first_line) AS position
FROM (SELECT export_file, label, min(line_no) AS first_line FROM fact_exports
      GROUP BY export_file, label)
"""

CODE_PREFIX_ROWS_SQL = """
SELECT export_file, line_no, code, label, rate, month, base, amount, boxes
FROM fact_exports WHERE code LIKE 'R%'
"""

YEAR_AND_MONTH_NAME_SQL = """
SELECT month, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_no,
       strftime(month, '%B') AS month_name
FROM (SELECT DISTINCT month FROM fact_exports WHERE month IS NOT NULL)
"""

EXPORT_VERSION_LINE_DIFF_SQL = """
WITH t AS (
  SELECT split_part(export_file, '/', 1) AS fund, code, label, rate, month, amount,
         split_part(export_file, '/', -1) = 'REMB_ATC2_2021_2024_bis.csv' AS is_new
  FROM fact_exports
  WHERE split_part(export_file, '/', -1) IN ('REMB_ATC2_2021_2024.csv', 'REMB_ATC2_2021_2024_bis.csv')),
k AS (
  SELECT fund, code, label, rate, month,
         count(*) FILTER (WHERE NOT is_new) AS old_lines, count(*) FILTER (WHERE is_new) AS new_lines,
         sum(amount) FILTER (WHERE NOT is_new) AS old_amount, sum(amount) FILTER (WHERE is_new) AS new_amount
  FROM t GROUP BY fund, code, label, rate, month)
SELECT * FROM (
  SELECT *, CASE WHEN old_lines = 0 THEN 'added' WHEN new_lines = 0 THEN 'removed'
                 WHEN old_lines <> new_lines OR (old_amount IS NULL) <> (new_amount IS NULL)
                      OR abs(old_amount - new_amount) > 0.005 THEN 'changed' END AS status
  FROM k)
WHERE status IS NOT NULL
"""

_AUDIT_NULL = "CAST(NULL AS VARCHAR)"

REIMBURSEMENT_AUDIT_SQL = f"""
SELECT 'duplicate_rows' AS "check", export_file, {_AUDIT_NULL} AS subject, CAST(duplicate_rows AS DOUBLE) AS value
FROM ({DUPLICATE_COUNT_SQL})
UNION ALL
SELECT 'null_cells', export_file, "column", CAST(n_null AS DOUBLE) FROM ({NULL_COUNTS_SQL})
UNION ALL
SELECT 'total_amount', export_file, {_AUDIT_NULL}, total_amount FROM ({GLOBAL_SUM_SQL})
UNION ALL
SELECT 'invalid_codes', f.export_file, {_AUDIT_NULL}, CAST(coalesce(i.n, 0) AS DOUBLE)
FROM (SELECT DISTINCT export_file FROM fact_exports) f
LEFT JOIN (SELECT export_file, sum(n) AS n FROM ({INVALID_CODE_COUNTS_SQL}) GROUP BY export_file) i
  USING (export_file)
UNION ALL
SELECT 'hierarchy_gap', fund, class, spread FROM ({RECONCILE_HIERARCHY_SQL}) WHERE spread <> 0
UNION ALL
SELECT 'version_rows', fund, {_AUDIT_NULL}, CAST(delta_rows AS DOUBLE) FROM ({COMPARE_VERSIONS_SQL})
UNION ALL
SELECT 'version_amount', fund, {_AUDIT_NULL}, delta_amount FROM ({COMPARE_VERSIONS_SQL})
"""
