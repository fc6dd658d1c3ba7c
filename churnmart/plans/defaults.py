"""Default run parameters of the jobs.

The order feed spans 2019-01-01..2024-12-31; measures are taken as of the
first day after it, and the calendar covers the span.
"""

import datetime as dt

AS_OF = dt.date(2025, 1, 1)
CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_END = dt.date(2024, 12, 31)
# The earlier state used by refresh, merge and transition jobs: orders before
# this date, measured as of it, with the calendar ending the day before.
PREVIOUS_CUTOFF = dt.date(2024, 1, 1)
PREVIOUS_CALENDAR_END = dt.date(2023, 12, 31)
HORIZON_ANCHOR = dt.date(2024, 12, 31)
