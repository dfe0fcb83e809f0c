"""Customer value, settlement, drift, column lineage and answer contexts against plain SQL."""

from __future__ import annotations

import pytest

from mercata.plans import customers as c
from mercata.plans import lineage as ln
from mercata.plans import operations as op
from mercata.plans import retrieval as rt
from tests.conftest import assert_same_rows

CASES = [
    (c.settlement_breaks, c.SETTLEMENT_BREAKS_SQL),
    (c.traffic_source_revenue, c.TRAFFIC_SOURCE_REVENUE_SQL),
    (c.cohort_revenue, c.COHORT_REVENUE_SQL),
    (c.customer_360, c.CUSTOMER_360_SQL),
    (ln.column_origins, ln.COLUMN_ORIGINS_SQL),
    (ln.dataset_schema_drift, ln.DATASET_SCHEMA_DRIFT_SQL),
    (op.payment_drift, op.PAYMENT_DRIFT_SQL),
    (rt.answer_context, rt.ANSWER_CONTEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)
