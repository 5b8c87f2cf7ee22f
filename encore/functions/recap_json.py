"""Serialising recap lists to and from JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.schemas import RECAP


def recap_to_json(recap: Column) -> Column:
    """JSON array of {"artist_name", "count"} objects; a NULL artist stays a JSON null."""
    return F.to_json(recap, {"ignoreNullFields": "false"})


def recap_from_json(text: Column) -> Column:
    """Parse a stored recap; text that is not a recap list gives NULL."""
    return F.from_json(text, RECAP)
