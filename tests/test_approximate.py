"""The approximate daily member count against the exact count, date by date."""

import pytest

from tests.helpers import duck, sf_dir
from wagerwatch.jobs import reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_active_members_within_five_percent(spark, folder):
    tables = sf_dir(folder)
    exact = dict(duck(tables).execute(reports.DAILY_ACTIVE_MEMBERS_EXACT_SQL).fetchall())
    approx = {r["day"]: r["approx_members"] for r in reports.daily_active_members_approx(spark, tables).collect()}
    assert set(approx) == set(exact)
    for day, count in exact.items():
        assert abs(approx[day] - count) <= 0.05 * count, (day, approx[day], count)
