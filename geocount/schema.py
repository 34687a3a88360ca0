"""Fixed schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

CHECKIN_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("loc_id", T.LongType()),
    ]
)
CHECKIN_COLUMNS = [f.name for f in CHECKIN_SCHEMA.fields]

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("loc_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

BOX_SCHEMA = T.StructType(
    [
        T.StructField("box_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("min_lat", T.DoubleType()),
        T.StructField("min_lon", T.DoubleType()),
        T.StructField("max_lat", T.DoubleType()),
        T.StructField("max_lon", T.DoubleType()),
    ]
)

SITE_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("km", T.DoubleType()),
    ]
)

ZONE_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("home_zone", T.StringType())])

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("dt", T.StringType()),
        T.StructField("km", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)
