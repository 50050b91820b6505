"""Default date parameters for the predefined queries."""

from datetime import date

from tallyhouse.functions.dates import Period

RUN_DATE = date(2018, 2, 1)
MONTH = Period.reported_on(RUN_DATE)
BUSINESS_DAY = date(2018, 1, 9)

# Run date for the following month, and the name suffix of that month's additional extracts.
NEXT_RUN_DATE = date(2018, 3, 1)
NEXT_SUFFIX = "_feb"

PORTFOLIO_DAY = date(2023, 7, 31)
HISTORY_PERIOD = Period(date(2023, 8, 1), date(2023, 9, 30))
MIRROR_APPEND_FROM = date(2023, 9, 1)
FORECAST_CUTOFF = date(2023, 9, 23)
TRAIN_BEFORE = date(2023, 1, 1)
