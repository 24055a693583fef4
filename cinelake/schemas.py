"""Declared schemas of the raw (Bronze), cleaned (Silver) and result (Gold) tables."""

from pyspark.sql import types as T

# Raw movie catalog export: id, title, pipe-delimited genres.
MOVIES = T.StructType(
    [
        T.StructField("movie_id", T.LongType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("genres", T.StringType(), True),
    ]
)

# Raw ratings history: stars given by a user to a movie at a Unix second.
RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("movie_id", T.LongType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("epoch_s", T.LongType(), True),
    ]
)

# Change events delivered by the rating feed after the history.
RATING_FEED = T.StructType(
    [
        T.StructField("feed_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("movie_id", T.LongType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("event_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

# Raw lines of catalog delta CSV files.
CATALOG_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

SILVER_MOVIES = T.StructType(MOVIES.fields + [T.StructField("release_year", T.IntegerType(), True)])

# Column order of Silver ratings as stored: the partition column comes last.
SILVER_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("movie_id", T.LongType(), True),
        T.StructField("epoch_s", T.LongType(), True),
        T.StructField("rated_at", T.TimestampType(), True),
        T.StructField("rating", T.DoubleType(), True),
    ]
)

# Column order of clean ratings as computed (before partitioned storage).
CLEAN_RATINGS_COLUMNS = ["user_id", "movie_id", "rating", "epoch_s", "rated_at"]
SILVER_RATINGS_COLUMNS = [f.name for f in SILVER_RATINGS.fields]
SILVER_MOVIES_COLUMNS = [f.name for f in SILVER_MOVIES.fields]

# Header names of the CSV exports, bound to our columns by position.
MOVIES_CSV_HEADER = ["movieId", "title", "genres"]
RATINGS_CSV_HEADER = ["userId", "movieId", "rating", "timestamp"]


def _columns(**types: type[T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind()) for name, kind in types.items()])


# The Gold tables, and the columns that hold any of their rows.
TOP_RATED = _columns(movie_id=T.LongType, title=T.StringType, vote_count=T.LongType, avg_rating=T.DoubleType)
GENRE_STATS = _columns(genre=T.StringType, rating_count=T.LongType, avg_rating=T.DoubleType)
TOP_PER_GENRE = _columns(
    genre=T.StringType, genre_rank=T.IntegerType, title=T.StringType, avg_rating=T.DoubleType, vote_count=T.LongType, release_year=T.IntegerType
)
GOLD_ROWS = _columns(
    genre=T.StringType, pos=T.IntegerType, movie_id=T.LongType, title=T.StringType, votes=T.LongType, avg_rating=T.DoubleType, release_year=T.IntegerType
)
