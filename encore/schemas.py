"""Declared schemas. Nothing in encore infers a schema from data."""

from pyspark.sql import types as T

HISTORY_COLUMNS = ["user_id", "name", "played_at", "album_name", "artist_name"]

HISTORY = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("played_at", T.TimestampType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
    ]
)

# history as stored: the same five columns plus the UTC play date it is partitioned by
STORED_HISTORY = T.StructType(HISTORY.fields + [T.StructField("played_date", T.DateType())])

PLAY_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("cursor_ms", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LISTENERS = T.StructType([T.StructField("id", T.LongType()), T.StructField("email", T.StringType())])

STORED_RECAPS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("wrapped", T.StringType()),
        T.StructField("time_added", T.DateType()),
    ]
)

TEMPLATES = T.StructType([T.StructField("name", T.StringType()), T.StructField("template", T.StringType())])

# One play item of a response body, narrowed to the fields the jobs read;
# the JSON reader skips every other field (ids, duration, popularity, ...).
PLAY_ITEM = T.StructType(
    [
        T.StructField("played_at", T.StringType()),
        T.StructField(
            "track",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("album", T.StructType([T.StructField("name", T.StringType())])),
                    T.StructField(
                        "artists",
                        T.ArrayType(T.StructType([T.StructField("name", T.StringType())])),
                    ),
                ]
            ),
        ),
    ]
)

# A response body; the extra field receives the text of a body that is not valid JSON.
PAGE_BODY = T.StructType(
    [
        T.StructField("items", T.ArrayType(PLAY_ITEM)),
    ]
)

RECAP_ENTRY = T.StructType(
    [T.StructField("artist_name", T.StringType()), T.StructField("count", T.LongType())]
)
RECAP = T.ArrayType(RECAP_ENTRY)

RECAPS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("recap", T.StringType()),
        T.StructField("time_added", T.DateType()),
    ]
)
