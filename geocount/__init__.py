"""geocount: check-in analytics on Spark DataFrames.

Loads geo-tagged check-ins (raw text or typed Parquet), works out where every
user was at a given instant, counts neighbours with distributed grid joins and
reports activity by time, user and place.  Every operator takes and returns
DataFrames built from Spark's built-in functions.
"""

from geocount.schema import CHECKIN_COLUMNS, CHECKIN_SCHEMA, FEED_SCHEMA, LINES_SCHEMA

__all__ = ["CHECKIN_COLUMNS", "CHECKIN_SCHEMA", "FEED_SCHEMA", "LINES_SCHEMA"]
