"""Sheet jobs compared with their reference SQL, plus edge cases on hand-made rows."""

from __future__ import annotations

import pytest

from sheaf.plans import reimbursement as rb
from tests.compare import assert_same, duck

CASES = [
    ("class_facts", lambda s, d: rb.class_facts(rb.read_sheet_rows(s, d)), rb.CLASS_MONTHLY_FACTS_SQL),
    ("class_facts_keyed", rb.class_facts_keyed, rb.CLASS_FACTS_KEYED_SQL),
    ("class_monthly_long", rb.class_monthly_long, rb.CLASS_MONTHLY_LONG_SQL),
    ("product_monthly_facts", rb.product_monthly_facts, rb.PRODUCT_MONTHLY_FACTS_SQL),
    ("workbook_pair_inventory", rb.workbook_pair_inventory, rb.WORKBOOK_PAIR_INVENTORY_SQL),
    ("half_alignment_report", rb.half_alignment_report, rb.HALF_ALIGNMENT_REPORT_SQL),
    ("sheet_header_records", rb.sheet_header_records, rb.SHEET_HEADER_RECORDS_SQL),
    ("sheet_footer_rows", rb.sheet_footer_rows, rb.SHEET_FOOTER_ROWS_SQL),
    ("sheet_preview", rb.sheet_preview, rb.SHEET_PREVIEW_SQL),
    ("product_id_audit", rb.product_id_audit, rb.PRODUCT_ID_AUDIT_SQL),
    ("product_rows_with_nulls", rb.product_rows_with_nulls, rb.PRODUCT_ROWS_WITH_NULLS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sheet_jobs_match_sql(spark, data_root, name, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(job(spark, tables), duck(tables, sql))
