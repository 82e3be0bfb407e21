"""Each query compared with the SQL statement of its result, run by DuckDB on the same tables."""

import pytest

from tests.helpers import assert_same_rows, duck, sf_dir, spark_rows
from wagerwatch.jobs import alerts, lookups, pipelines, reports, reviews, totals, withdrawals
from wagerwatch.streaming import jobs as streams

CASES = [
    (totals.bet_deltas, totals.BET_DELTAS_SQL),
    (totals.invalid_bet_events, totals.INVALID_BET_EVENTS_SQL),
    (totals.lifetime_totals, totals.LIFETIME_TOTALS_SQL),
    (totals.payout_ratio, totals.PAYOUT_RATIO_SQL),
    (totals.running_totals, totals.RUNNING_TOTALS_SQL),
    (totals.month_scope_events, totals.MONTH_SCOPE_EVENTS_SQL),
    (totals.day_scope_events, totals.DAY_SCOPE_EVENTS_SQL),
    (totals.monthly_totals, totals.MONTHLY_TOTALS_SQL),
    (totals.daily_totals, totals.DAILY_TOTALS_SQL),
    (totals.yesterday_totals, totals.YESTERDAY_TOTALS_SQL),
    (totals.daily_totals_include_start, totals.DAILY_TOTALS_INCLUDE_START_SQL),
    (totals.totals_by_month, totals.TOTALS_BY_MONTH_SQL),
    (totals.totals_by_day, totals.TOTALS_BY_DAY_SQL),
    (totals.period_bounds, totals.PERIOD_BOUNDS_SQL),
    (withdrawals.withdrawal_markers, withdrawals.WITHDRAWAL_MARKERS_SQL),
    (withdrawals.member_timeline, withdrawals.MEMBER_TIMELINE_SQL),
    (withdrawals.bet_withdrawal_pairs, withdrawals.BET_WITHDRAWAL_PAIRS_SQL),
    (withdrawals.effective_resets, withdrawals.EFFECTIVE_RESETS_SQL),
    (withdrawals.last_withdraw_per_member, withdrawals.LAST_WITHDRAW_PER_MEMBER_SQL),
    (withdrawals.since_withdrawal_totals, withdrawals.SINCE_WITHDRAWAL_TOTALS_SQL),
    (withdrawals.since_withdrawal_drop_ties, withdrawals.SINCE_WITHDRAWAL_DROP_TIES_SQL),
    (withdrawals.running_since_withdrawal, withdrawals.RUNNING_SINCE_WITHDRAWAL_SQL),
    (withdrawals.totals_per_withdrawal_cycle, withdrawals.TOTALS_PER_WITHDRAWAL_CYCLE_SQL),
    (withdrawals.turnover_before_withdrawal, withdrawals.TURNOVER_BEFORE_WITHDRAWAL_SQL),
    (alerts.latest_threshold, alerts.LATEST_THRESHOLD_SQL),
    (alerts.threshold_history, alerts.THRESHOLD_HISTORY_SQL),
    (alerts.threshold_as_of, alerts.THRESHOLD_AS_OF_SQL),
    (alerts.alerts_lifetime, alerts.ALERTS_LIFETIME_SQL),
    (alerts.alerts_monthly, alerts.ALERTS_MONTHLY_SQL),
    (alerts.alerts_daily, alerts.ALERTS_DAILY_SQL),
    (alerts.alerts_yesterday, alerts.ALERTS_YESTERDAY_SQL),
    (alerts.risk_alerts, alerts.RISK_ALERTS_SQL),
    (alerts.members_over_threshold, alerts.MEMBERS_OVER_THRESHOLD_SQL),
    (reports.member_risk_profile, reports.MEMBER_RISK_PROFILE_SQL),
    (reports.first_breach_per_member, reports.FIRST_BREACH_PER_MEMBER_SQL),
    (reports.alert_counts_by_day, reports.ALERT_COUNTS_BY_DAY_SQL),
    (reports.threshold_version_alerts, reports.THRESHOLD_VERSION_ALERTS_SQL),
    (reports.platform_totals_by_month, reports.PLATFORM_TOTALS_BY_MONTH_SQL),
    (reports.top_winners_by_month, reports.TOP_WINNERS_BY_MONTH_SQL),
    (reports.negative_since_withdrawal, reports.NEGATIVE_SINCE_WITHDRAWAL_SQL),
    (reports.repeated_settlements, reports.REPEATED_SETTLEMENTS_SQL),
    (reports.orphan_withdrawals, reports.ORPHAN_WITHDRAWALS_SQL),
    (lookups.lookup_lifetime, lookups.LOOKUP_LIFETIME_SQL),
    (lookups.lookup_since_withdrawal, lookups.LOOKUP_SINCE_WITHDRAWAL_SQL),
    (lookups.lookup_monthly, lookups.LOOKUP_MONTHLY_SQL),
    (lookups.lookup_daily, lookups.LOOKUP_DAILY_SQL),
    (lookups.daily_report, lookups.DAILY_REPORT_SQL),
    (lookups.totals_lookup_service, lookups.TOTALS_LOOKUP_SERVICE_SQL),
    (reports.daily_restatement_job, reports.DAILY_RESTATEMENT_SQL),
    (reports.cancellation_audit_job, reports.CANCELLATION_AUDIT_SQL),
    (reports.threshold_backtest_job, reports.THRESHOLD_BACKTEST_SQL),
    (lookups.lookup_replay_job, lookups.LOOKUP_REPLAY_SQL),
    (lookups.member_lookup, lookups.MEMBER_LOOKUP_SQL),
    (reviews.alert_episodes_job, reviews.ALERT_EPISODES_SQL),
    (reviews.alert_correction_job, reviews.ALERT_CORRECTION_SQL),
    (reviews.threshold_change_review_job, reviews.THRESHOLD_CHANGE_REVIEW_SQL),
    (reviews.withdrawal_repair_job, reviews.WITHDRAWAL_REPAIR_SQL),
    (reviews.game_payout_report_job, reviews.GAME_PAYOUT_REPORT_SQL),
    (lookups.stored_totals_job, lookups.TOTALS_LOOKUP_SERVICE_SQL),
    (pipelines.alert_history_job, alerts.ALERT_HISTORY_SQL),
    (pipelines.lifetime_risk_job, totals.LIFETIME_TOTALS_SQL),
    (pipelines.monthly_risk_job, totals.MONTHLY_TOTALS_SQL),
    (pipelines.daily_risk_job, totals.DAILY_TOTALS_SQL),
    (pipelines.since_withdrawal_risk_job, withdrawals.SINCE_WITHDRAWAL_TOTALS_SQL),
    (pipelines.threshold_listener_job, alerts.LATEST_THRESHOLD_SQL),
    (pipelines.risk_alerts_job, alerts.RISK_ALERTS_SQL),
    (pipelines.risk_service_entry, pipelines.RISK_SERVICE_ENTRY_SQL),
    (streams.stream_lifetime_totals, totals.LIFETIME_TOTALS_SQL),
    (streams.stream_period_totals, streams.STREAM_PERIOD_TOTALS_SQL),
    (streams.stream_since_withdrawal_totals, withdrawals.SINCE_WITHDRAWAL_TOTALS_SQL),
    (streams.stream_alerts, alerts.RISK_ALERTS_SQL),
    (streams.stream_threshold_updates, alerts.LATEST_THRESHOLD_SQL),
    (streams.stream_snapshot_sink, totals.LIFETIME_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    tables = sf_dir(folder)
    expected = duck(tables).execute(sql).fetchall()
    assert_same_rows(spark_rows(query(spark, tables)), expected)
