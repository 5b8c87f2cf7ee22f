"""Default parameters of the scheduled jobs over the landed data."""

# Sunday closing the recap week the week job reports on.
RECAP_DATE = "2025-12-21"
# The earlier Sunday whose recap is stored before it.
PREVIOUS_RECAP_DATE = "2025-12-14"
# Start of the fetch run whose request cursors are replayed, UTC.
CURSOR_RUN_AT = "2025-12-28T00:00:00+00:00"
CURSOR_SLOTS = 12
# The fetch client steps its cursor back by this many milliseconds per request.
CURSOR_STEP_MS = 7200
PAGE_LIMIT = 50
TOP_K = 3
# Time range read back by the partition-pruned history scan, [start, end) UTC.
SCAN_START = "2025-12-01T00:00:00+00:00"
SCAN_END = "2025-12-08T00:00:00+00:00"
TEMPLATE_NAME = "wrapped_template"
SENDER = "recaps@example.org"
SUBJECT = "Your week in music"
# How late a play may arrive and still be counted in its week by the stream.
STREAM_LATENESS = "2 days"
# Calendar year summed up by the year recap.
YEAR = 2025
# Last day and lengths in days of the ranges whose reach is reported.
REACH_LAST_DAY = "2025-12-20"
REACH_RANGES = (7, 28, 84)
