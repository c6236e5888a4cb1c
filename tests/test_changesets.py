"""Change logs and release metrics against their SQL."""

import pytest

from compare import assert_same
from conftest import data_root
from deliverylens.plans import changesets, delivery_sql, releases


@pytest.mark.parametrize("job,sql", [
    (changesets.run_deployment_changesets, delivery_sql.FIRST_DEPLOYMENT_PER_PULL_REQUEST_SQL),
    (releases.run_release_delivery_metrics, delivery_sql.RELEASES_AS_DEPLOYMENTS_PER_MONTH_SQL)], ids=["changesets", "releases"])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_jobs_match_sql(spark, job, sql, scale):
    assert assert_same(job(spark, data_root(scale)), sql, data_root(scale)) > 0
