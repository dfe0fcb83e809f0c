"""Change streams against SQL, after stops and repeated messages, and the folding of their batches."""

from __future__ import annotations

import os

import pytest
from mercata.streaming import captures as c
from tests.conftest import assert_same_rows

CASES = [(c.product_cdc_state, c.PRODUCT_CDC_STATE_SQL), (c.coupon_campaign_report, c.COUPON_CAMPAIGN_REPORT_SQL),
         (c.change_audit_trail, c.CHANGE_AUDIT_TRAIL_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[j[0].__name__ for j in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)
