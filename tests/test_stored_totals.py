"""Stored totals tables: repeated loads, other splits, and lookups before anything is stored."""

from tests.helpers import assert_same_rows, sf_dir, spark_rows
from wagerwatch.jobs import lookups as jobs
from wagerwatch.plans import lookups, stored_totals
from wagerwatch.sources.tables import RiskTables


def test_repeated_load_and_other_split_change_nothing(spark, tmp_path):
    tables = sf_dir("sf0.001")
    first = spark_rows(jobs.stored_totals_job(spark, tables, str(tmp_path / "a")))
    assert_same_rows(spark_rows(jobs.stored_totals_job(spark, tables, str(tmp_path / "a"))), first)
    assert_same_rows(spark_rows(jobs.stored_totals_job(spark, tables, str(tmp_path / "b"), 178700000000000000)), first)


def test_nulls_while_nothing_is_stored(spark, tmp_path):
    requests = RiskTables(spark, sf_dir("sf0.001")).lookup_requests()
    answers = lookups.answer_requests(requests, stored_totals.stored_tables(spark, str(tmp_path))).collect()
    assert len(answers) == requests.count()
    assert all(row.valid_bet_amount is None and row.last_withdraw is None for row in answers)
