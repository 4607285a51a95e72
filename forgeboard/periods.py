"""Default reporting period dates for the named queries."""

from datetime import date

RECENT_CREATION_CUTOFF = date(2023, 7, 1)
QUARTER_START = date(2024, 1, 1)
LAST_MONTH_START = date(2024, 3, 1)
QUARTER_END = date(2024, 3, 31)
LAST_DELIVERY_DATE = date(2024, 4, 14)
