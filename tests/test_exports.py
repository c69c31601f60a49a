"""Fact-export audits compared with their reference SQL on two data sets."""

from __future__ import annotations

import pytest

from sheaf.plans import exports
from tests.compare import assert_same, duck

CASES = [
    ("duplicate_count", exports.duplicate_count, exports.DUPLICATE_COUNT_SQL),
    ("null_counts", exports.null_counts, exports.NULL_COUNTS_SQL),
    ("global_sum", exports.global_sum, exports.GLOBAL_SUM_SQL),
    ("reconcile_hierarchy", exports.reconcile_hierarchy, exports.RECONCILE_HIERARCHY_SQL),
    ("compare_versions", exports.compare_versions, exports.COMPARE_VERSIONS_SQL),
    ("invalid_code_counts", exports.invalid_code_counts, exports.INVALID_CODE_COUNTS_SQL),
    ("short_code_rows", exports.short_code_rows, exports.SHORT_CODE_ROWS_SQL),
    ("prefix_total", exports.prefix_total, exports.PREFIX_TOTAL_SQL),
    ("group_sum_ranked", exports.group_sum_ranked, exports.GROUP_SUM_RANKED_SQL),
    ("group_cumsum", exports.group_cumsum, exports.GROUP_CUMSUM_SQL),
    ("distinct_values", exports.distinct_values, exports.DISTINCT_VALUES_SQL),
    ("code_prefix_rows", exports.code_prefix_rows, exports.CODE_PREFIX_ROWS_SQL),
    ("year_and_month_name", exports.year_and_month_name, exports.YEAR_AND_MONTH_NAME_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_export_jobs_match_sql(spark, data_root, name, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(job(spark, tables), duck(tables, sql))


@pytest.mark.parametrize("block", [1, 7, 64])
def test_running_total_is_exact_across_blocks(spark, data_root, block):
    tables = f"{data_root}/odd"
    got = exports.running_amount(exports.read_exports(spark, tables), block=block)
    assert_same(got, duck(tables, exports.GROUP_CUMSUM_SQL))


def test_hierarchy_uses_the_four_level_files_only(spark):
    row = lambda name, amount: (f"f/{name}", 1, "A01", "l", "65%", None, 1.0, amount, 1.0)
    schema = "export_file string, line_no bigint, code string, label string, rate string, month date, base double, amount double, boxes double"
    facts = spark.createDataFrame([row("REMB_ATC2_2021_2024.csv", 5.0), row("REMB_ATC2_2021_2024_bis.csv", 7.0),
                                   row("OLD_REMB_ATC2_2021_2024.csv", 9.0), row("REMB_ATC2_2020.csv", 11.0)], schema)
    assert [r.total_atc2 for r in exports.hierarchy_totals(facts).collect()] == [5.0]
