"""Results must not depend on the session time zone (local periods are UTC+7 by rule)."""

import pytest

from tests.helpers import assert_same_rows, duck, sf_dir, spark_rows
from wagerwatch.jobs import alerts, lookups, reports, totals
from wagerwatch.streaming import jobs as streams

CASES = [
    (totals.period_bounds, totals.PERIOD_BOUNDS_SQL),
    (totals.totals_by_day, totals.TOTALS_BY_DAY_SQL),
    (alerts.risk_alerts, alerts.RISK_ALERTS_SQL),
    (reports.alert_counts_by_day, reports.ALERT_COUNTS_BY_DAY_SQL),
    (lookups.totals_lookup_service, lookups.TOTALS_LOOKUP_SERVICE_SQL),
    (streams.stream_alerts, alerts.RISK_ALERTS_SQL),
]


@pytest.fixture
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_same_result_in_another_session_zone(new_york, query, sql):
    tables = sf_dir("sf0.01")
    assert_same_rows(spark_rows(query(new_york, tables)), duck(tables).execute(sql).fetchall())
