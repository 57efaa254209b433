"""Shape of the flagship plan: what would matter at scale."""

import os

from chartaudit.plans.audit import Audit
from chartaudit.sources.tables import ClinicalTables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_plan_shape(spark, data_root):
    t = ClinicalTables(spark, os.path.join(data_root, "sf0.001"))
    audit = Audit(t.documents(), t.billing_groups(), t.rules(), [("2024-01-01", "2024-12-31")])
    plan = _plan(audit.findings("u/"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The report text is scanned once, with the version filter pushed down.
    assert plan.count("clinical_docs.parquet") == 1
    assert "EqualTo(context,current)" in plan
