"""Column expressions shared by the jobs."""

from venue_analytics.functions.text import (
    TEST_ACCOUNT_PATTERN, fold_payment_type, matches, visit_type)
from venue_analytics.functions.time import (
    closing_time, duration_minutes, event_ts, floor_div, month_name, month_start,
    parse_local_ts, parse_visit_date, week_start)

__all__ = [
    "TEST_ACCOUNT_PATTERN", "closing_time", "duration_minutes", "event_ts", "floor_div",
    "fold_payment_type", "matches", "month_name", "month_start", "parse_local_ts",
    "parse_visit_date", "visit_type", "week_start",
]
