"""Operations reports against their SQL statements over the same tables."""

from __future__ import annotations

import pytest

from mercata.plans import operations as o
from tests.conftest import assert_same_rows

CASES = [
    (o.shipping_sla_breaches, o.SHIPPING_SLA_BREACHES_SQL),
    (o.review_quality_labels, o.REVIEW_QUALITY_LABELS_SQL),
    (o.device_sharing_hubs, o.DEVICE_SHARING_HUBS_SQL),
    (o.job_run_health, o.JOB_RUN_HEALTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), mid_dir, sql)
