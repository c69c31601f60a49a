"""Further jobs compared with their reference SQL."""

from __future__ import annotations

import pytest

from sheaf.plans import exports, race, reimbursement, vehicles
from tests.compare import assert_same, duck

CASES = [
    ("race_page_latest", race.race_page_latest, race.RACE_PAGE_LATEST_SQL),
    ("vehicle_catalog_upsert", vehicles.vehicle_catalog_upsert, vehicles.VEHICLE_CATALOG_UPSERT_SQL),
    ("table_profile", vehicles.table_profile, vehicles.TABLE_PROFILE_SQL),
    ("reimbursement_audit", exports.reimbursement_audit, exports.REIMBURSEMENT_AUDIT_SQL),
    ("product_join_fanout", reimbursement.product_join_fanout_report, reimbursement.PRODUCT_JOIN_FANOUT_SQL),
    ("product_class_reconcile", reimbursement.product_class_reconcile, reimbursement.PRODUCT_CLASS_RECONCILE_SQL),
    ("class_rows_rejected", reimbursement.class_rows_rejected, reimbursement.CLASS_ROWS_REJECTED_SQL),
    ("segment_score_median", vehicles.segment_score_median, vehicles.SEGMENT_SCORE_MEDIAN_SQL),
    ("export_version_line_diff", exports.export_version_line_diff, exports.EXPORT_VERSION_LINE_DIFF_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, name, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same(job(spark, tables), duck(tables, sql))
