"""Folding movies that the catalog lists under several ids into one.

Ids are the same movie when their titles, without surrounding spaces, and their
release years are equal. The lowest id stays with its own title and genres, and the
ratings of the others move to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas, workspace
from cinelake.operators import dedup
from cinelake.plans.analytics import movie_stats
from cinelake.plans.cleaning import RATING_PREFERENCE, clean_movies, clean_ratings
from cinelake.sources import tables
from cinelake.sources.parquet import read_table, write_table


def kept_ids(movies: DataFrame) -> DataFrame:
    """(movie_id, kept_id) for every id that shares its movie with others, kept ones included.

    Movies without a release year stay apart.
    """
    title = F.trim("title").alias("name")
    dated = movies.where(F.col("release_year").isNotNull()).select("movie_id", title, "release_year")
    groups = dated.groupBy("name", "release_year").agg(F.min("movie_id").alias("kept_id"), F.count("*").alias("ids"))
    return dated.join(groups.where("ids > 1"), ["name", "release_year"]).select("movie_id", "kept_id")


def moved_ratings(ratings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Clean ratings with merged movies under their kept id, one for each user and movie.

    Of a user's ratings for several ids of one movie the latest stays, then the
    highest. Only ratings of merged movies are grouped anew; all others pass through.
    """
    merged = ratings.join(mapping, "movie_id").withColumn("movie_id", F.col("kept_id")).select(*ratings.columns)
    others = ratings.join(mapping, "movie_id", "left_anti").select(*ratings.columns)
    return others.unionByName(dedup(merged, ["user_id", "movie_id"], RATING_PREFERENCE))


def merge_duplicates(spark: SparkSession, movies: DataFrame, ratings: DataFrame, root: str) -> DataFrame:
    """Write the merged Silver tables and the id mapping; returns a row for each kept movie.

    ``ids`` is the number of ids it joins, ``dropped_votes`` that of ratings dropped because
    their user had rated several of them. Merging the merged tables again changes nothing.
    """
    write_table(kept_ids(movies), f"{root}/kept_ids")
    mapping = spark.read.schema("movie_id long, kept_id long").parquet(f"{root}/kept_ids")
    gone = mapping.where("movie_id <> kept_id").select("movie_id")
    write_table(movies.join(gone, "movie_id", "left_anti").select(*schemas.SILVER_MOVIES_COLUMNS), f"{root}/silver_movies")
    write_table(moved_ratings(ratings, mapping).select(*schemas.SILVER_RATINGS_COLUMNS), f"{root}/silver_ratings", partition_by="rating")

    kept = read_table(spark, f"{root}/silver_movies", schemas.SILVER_MOVIES)
    after = movie_stats(read_table(spark, f"{root}/silver_ratings", schemas.SILVER_RATINGS))
    before = ratings.join(mapping, "movie_id").groupBy(F.col("kept_id").alias("movie_id")).agg(F.count("*").alias("votes_before"))
    joined = mapping.groupBy(F.col("kept_id").alias("movie_id")).agg(F.count("*").alias("ids"))
    votes = F.coalesce("vote_count", F.lit(0))
    return kept.join(after, "movie_id", "left").join(joined, "movie_id", "left").join(before, "movie_id", "left").select(
        "movie_id",
        "title",
        F.coalesce("ids", F.lit(1)).cast("long").alias("ids"),
        votes.cast("long").alias("vote_count"),
        "avg_rating",
        F.coalesce(F.col("votes_before") - votes, F.lit(0)).cast("long").alias("dropped_votes"),
    )


def merge_duplicate_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean catalog and ratings with duplicate movies merged; a row for each movie left."""
    movies, ratings = clean_movies(tables.movies(spark, tables_dir)), clean_ratings(tables.ratings(spark, tables_dir))
    return merge_duplicates(spark, movies, ratings, workspace.fresh_dir(spark, "duplicates"))


# --- expected-result SQL (DuckDB dialect) over views named like the raw tables -----------

MERGE_DUPLICATE_MOVIES_SQL = """
WITH m AS (
  SELECT movie_id, title, TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)', 1), '') AS INTEGER) AS release_year
  FROM movies WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title ASC, genres ASC NULLS LAST) = 1
),
k AS (
  SELECT *, CASE WHEN release_year IS NULL THEN movie_id
                 ELSE min(movie_id) OVER (PARTITION BY trim(title, ' '), release_year) END AS kept_id
  FROM m
),
r AS (
  SELECT user_id, movie_id, rating, epoch_s FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC NULLS LAST, rating DESC) = 1
),
moved AS (
  SELECT user_id, kept_id, rating,
         row_number() OVER (PARTITION BY user_id, kept_id ORDER BY epoch_s DESC NULLS LAST, rating DESC) AS place
  FROM r JOIN k USING (movie_id)
),
votes AS (
  SELECT kept_id, count(*) FILTER (WHERE place = 1) AS vote_count, avg(rating) FILTER (WHERE place = 1) AS avg_rating,
         count(*) FILTER (WHERE place > 1) AS dropped_votes
  FROM moved GROUP BY kept_id
),
ids AS (SELECT kept_id, count(*) AS ids FROM k GROUP BY kept_id)
SELECT k.movie_id, k.title, ids.ids, coalesce(vote_count, 0) AS vote_count, avg_rating, coalesce(dropped_votes, 0) AS dropped_votes
FROM k JOIN ids ON ids.kept_id = k.movie_id LEFT JOIN votes ON votes.kept_id = k.movie_id
"""
