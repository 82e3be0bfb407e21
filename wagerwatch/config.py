"""Constants shared by the whole library."""

from __future__ import annotations

import datetime as _dt

# Event types that change the totals; names match exactly (case and spaces matter).
BET_SETTLED = "BET_SETTLED"
BET_UPDATE_SETTLE = "BET_UPDATE_SETTLE"
BET_CANCELED = "BET_CANCELED"

# The platform's wall clock runs at UTC+7; settle/finished times are stored in it.
LOCAL_OFFSET_HOURS = 7
LOCAL_OFFSET_MICROS = LOCAL_OFFSET_HOURS * 3600 * 1_000_000
MICROS_PER_DAY = 86_400 * 1_000_000

# Config type whose default threshold applies to all members.
DEFAULT_CONFIG_TYPE = 0

# Payout ratios are shown rounded half-up to this many decimal places.
RATIO_SCALE = 5

# Scope labels used in alerts and the combined totals table.
SCOPE_LIFETIME = "lifetime"
SCOPE_MONTHLY = "monthly"
SCOPE_DAILY = "daily"
SCOPE_YESTERDAY = "yesterday"
SCOPE_SINCE_WITHDRAWAL = "since_withdrawal"

# Session setting that overrides the as-of local date of period reports.
AS_OF_CONF = "spark.wagerwatch.asOf"

# As-of local date of period reports when neither an argument nor AS_OF_CONF gives one.
# The reports never read the clock, so re-running them gives the same answer.
DEFAULT_AS_OF = _dt.date(2026, 8, 20)

# Most rows of one member a single task scans; members above it are split into
# arrival-order chunks of about this many rows (see operators/prefix.py).
CHUNK_TARGET_ROWS = 10_000_000

# Session setting that overrides CHUNK_TARGET_ROWS (to match executor memory).
CHUNK_ROWS_CONF = "spark.wagerwatch.chunkTargetRows"

# Largest threshold-version table that is broadcast; beyond it a shuffle join is used.
MAX_BROADCAST_VERSIONS = 200_000
