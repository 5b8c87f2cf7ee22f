"""Column-level functions: built-in Spark expressions only, no Python UDFs."""

from encore.functions.recap_json import recap_from_json, recap_to_json
from encore.functions.render import render_recap
from encore.functions.text import join_artist_names
from encore.functions.time import (
    cursor_grid,
    day_start,
    parse_played_at,
    utc_date,
    week_bounds,
    week_end_of,
)

__all__ = [
    "cursor_grid",
    "day_start",
    "join_artist_names",
    "parse_played_at",
    "recap_from_json",
    "recap_to_json",
    "render_recap",
    "utc_date",
    "week_bounds",
    "week_end_of",
]
