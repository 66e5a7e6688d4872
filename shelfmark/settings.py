"""Default dates for the entry points.

No computation reads the system clock, so runs are reproducible. Every entry point that
depends on one of these dates also accepts it as an argument.
"""

from datetime import date, datetime, time

RUN_DATE = date(2024, 9, 1)
RUN_TIME = datetime.combine(RUN_DATE, time.min)

# Sales before this date form the baseline for drift detection.
DRIFT_BASELINE_END = date(2024, 6, 1)

# Sales before this date form the "before" snapshot in the RFM migration report.
MIGRATION_START = date(2024, 3, 1)

# The first month for which every location is expected to have weather data.
WEATHER_START = date(2020, 1, 1)

# The first invoice year that has its own bronze table.
FIRST_BRONZE_YEAR = 2020
