"""CSV round trips: written files read back equal the rows they came from."""

from __future__ import annotations

import os

from sheaf.plans import reimbursement as rb
from sheaf.plans import vehicles as v


def test_class_facts_csv_export_reads_back_exactly(spark, data_root):
    tables = os.path.join(data_root, "odd")
    back = rb.class_facts_csv_export(spark, tables)
    facts = rb.class_facts(rb.read_sheet_rows(spark, tables))
    assert back.exceptAll(facts).count() == 0 and facts.exceptAll(back).count() == 0
