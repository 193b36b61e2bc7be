"""Column layouts of the service's tables.

The delimited text files carry only the first three fields the jobs read;
the parquet tables carry the full profile, catalogue and rating records.
"""

from pyspark.sql import types as T

# Field names, in file order, of the ::-delimited text records.
USERS_TEXT_FIELDS = ("user_id", "gender", "age")
MOVIES_TEXT_FIELDS = ("movie_id", "title", "genres")
RATINGS_TEXT_FIELDS = ("user_id", "movie_id", "rating")

USERS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

FEED_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

USER_UPDATES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("change_seq", T.LongType()),
])

PROFILE_COLUMNS = ("gender", "age", "occupation", "zip_code")
