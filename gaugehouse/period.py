"""Default reporting period for the named queries.

A directory of input tables is a snapshot of three consecutive stages: the warehouse after its last
load, the messages landed since, and the fetches not yet published. Fixed dates keep reports on
such a snapshot reproducible. Scheduled jobs take their dates from the caller or the system clock.
"""

from datetime import UTC, date, datetime

STORED_DAY = date(2024, 2, 18)
STORED_REBUILD_TIME = datetime(2024, 2, 18, 8)

LANDED_DAY = date(2024, 3, 31)
LANDED_LOAD_TIME = datetime(2024, 3, 31, 7)
PAST_REPORT_TIME = datetime(2024, 3, 12, 5, 15, tzinfo=UTC)
FIRST_LOAD_END = datetime(2024, 3, 25, tzinfo=UTC)
SECOND_LOAD_START = datetime(2024, 3, 23, tzinfo=UTC)
FAULTY_FETCH_START = datetime(2024, 2, 21, tzinfo=UTC)
FAULTY_FETCH_END = datetime(2024, 2, 22, tzinfo=UTC)

BACKFILL_DAYS = (date(2024, 4, 5), date(2024, 4, 10))
INCREMENTAL_LOAD_TIME = datetime(2024, 4, 11, 5)
FORECAST_START = datetime(2024, 4, 9, tzinfo=UTC)
