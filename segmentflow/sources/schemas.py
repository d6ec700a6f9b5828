"""Fixed schemas of the input tables.

Reading with a declared schema avoids schema inference over every file of a
large table and makes a changed upstream type fail loudly at the scan.
"""

from pyspark.sql import types as T

SEGMENT_FACTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("segment_type", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("fact_year", T.StringType()),
        T.StructField("fact_month", T.StringType()),
        T.StructField("fact_day", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SEGMENT_EXPORTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LISTENS = T.StructType(
    [
        T.StructField("listen_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("seconds", T.IntegerType()),
        T.StructField("device", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

LISTENERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_at", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("marketing_opt_in", T.BooleanType()),
    ]
)

TRACKS = T.StructType(
    [
        T.StructField("track_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("duration_s", T.IntegerType()),
        T.StructField("release_year", T.IntegerType()),
    ]
)

TABLES = {
    "segment_facts": SEGMENT_FACTS,
    "segment_exports": SEGMENT_EXPORTS,
    "listens": LISTENS,
    "listeners": LISTENERS,
    "tracks": TRACKS,
}

# The canonical observation log every timeline operator consumes.
CANONICAL_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("segment_type", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

CENSUS = T.StructType(
    [
        T.StructField("segment_date", T.DateType()),
        T.StructField("segment_type", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("users", T.LongType()),
    ]
)

TRANSITIONS = T.StructType(
    [
        T.StructField("segment_type", T.StringType()),
        T.StructField("before_segment", T.StringType()),
        T.StructField("after_segment", T.StringType()),
        T.StructField("change_date", T.DateType()),
        T.StructField("users", T.LongType()),
    ]
)
