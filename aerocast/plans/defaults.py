"""Run parameters used when a caller gives none.

The daily jobs run for a date; these defaults describe the last day of the loaded
history (readings end on 2024-12-31, weather forecasts reach seven days beyond).
Scheduled runs pass their own values.
"""

import datetime as dt

# Run date of the daily feature, forecast and surface jobs.
RUN_DATE = dt.date(2024, 12, 31)

# Clock time at which the refresh check runs: the midnight after the run date.
REFRESH_NOW = dt.datetime(2025, 1, 1, 0, 0)

# Arrival time that separates stored readings from the next increment.
HIGH_WATER_CUTOFF = dt.datetime(2024, 12, 24, 0, 0)
