"""Default timestamps and date ranges for the built-in queries."""

from datetime import date, datetime, timezone

from tillstream.models.period import Period

# End of the input data, and the reference time for counter expiry.
NOW = datetime(2024, 3, 11, 14, tzinfo=timezone.utc)
# Arrival-time cutoffs for the batch layer: one for overlapping batch and speed layers, one for a handoff between them.
LAST_BATCH_RUN = datetime(2024, 3, 11, 13, tzinfo=timezone.utc)
HANDOFF = datetime(2024, 3, 11, 12, tzinfo=timezone.utc)

# Start and stop times for the queries that restart streaming jobs.
ARCHIVER_STOP = datetime(2024, 3, 5, 12, 30, tzinfo=timezone.utc)
COUNTERS_START = datetime(2024, 3, 4, tzinfo=timezone.utc)
COUNTERS_STOP = datetime(2024, 3, 11, 12, 30, tzinfo=timezone.utc)

# The first archive partition date loaded by an incremental refresh, and the event-date range to backfill.
FIRST_NEW_FOLDER = date(2024, 3, 7)
BACKFILL = Period(date(2024, 2, 26), date(2024, 3, 3))

# Four-week training window for the models.
HISTORY = Period(date(2024, 2, 5), date(2024, 3, 3))
