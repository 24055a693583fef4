"""Movies related through their raters: cosine neighbours and co-rating components.

Both start from co-rating counts of movie pairs (:mod:`cinelake.operators.cooccurrence`),
computed with each user's ratings split into chunk pairs, so a user who rated
a large part of the catalog is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import rating_units
from cinelake.operators import min_support, top_n_per_group
from cinelake.operators.cooccurrence import co_occurrence
from cinelake.operators.graph import connected_components
from cinelake.plans.cleaning import clean_ratings
from cinelake.sources import tables


def similar_movies(
    ratings: DataFrame, min_ratings: int = 50, min_common: int = 10, top: int = 10
) -> DataFrame:
    """For each movie with ``min_ratings`` ratings, its ``top`` most similar such movies.

    A movie's vector holds each user's rating (0 when absent); similarity is
    the cosine of two vectors. Products and squared lengths are summed in
    whole rating units (integers), so equal similarities compare equal.
    Pairs need ``min_common`` common raters; ties go to the smaller id.
    """
    units = ratings.select("user_id", "movie_id", rating_units("rating").alias("u"))
    per_movie = units.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("u") * F.col("u")).alias("sq")
    )
    popular = min_support(per_movie, min_ratings, "n").select("movie_id", "sq")
    kept = units.join(popular.select("movie_id"), "movie_id", "left_semi")
    pairs = co_occurrence(kept, "user_id", "movie_id", "u").where(F.col("shared") >= F.lit(min_common))
    norms_a = popular.select(F.col("movie_id").alias("item_a"), F.col("sq").alias("sq_a"))
    norms_b = popular.select(F.col("movie_id").alias("item_b"), F.col("sq").alias("sq_b"))
    scored = pairs.join(norms_a, "item_a").join(norms_b, "item_b").select(
        "item_a",
        "item_b",
        "shared",
        (F.col("dot") / F.sqrt(F.col("sq_a").cast("double") * F.col("sq_b").cast("double"))).alias("similarity"),
    )
    both = scored.select(
        F.col("item_a").alias("movie_id"), F.col("item_b").alias("other_id"), "shared", "similarity"
    ).unionByName(
        scored.select(F.col("item_b").alias("movie_id"), F.col("item_a").alias("other_id"), "shared", "similarity")
    )
    order = [F.col("similarity").desc(), F.col("other_id").asc()]
    ranked = top_n_per_group(both, "movie_id", order, top, "sim_rank")
    return ranked.select(
        "movie_id", "sim_rank", "other_id", F.col("shared").alias("co_raters"), "similarity"
    )


def co_rating_components(ratings: DataFrame, min_shared: int = 5) -> DataFrame:
    """Each rated movie with the smallest movie id reachable through co-rating links.

    Two movies are linked when at least ``min_shared`` distinct users rated both.
    """
    pairs = co_occurrence(ratings.select("user_id", "movie_id"), "user_id", "movie_id")
    edges = pairs.where(F.col("shared") >= F.lit(min_shared)).select(
        F.col("item_a").alias("src"), F.col("item_b").alias("dst")
    )
    vertices = ratings.select(F.col("movie_id").alias("id")).distinct()
    comps = connected_components(vertices, edges)
    return comps.select(F.col("id").alias("movie_id"), F.col("component").alias("component_id"))


# --- jobs over a folder of raw tables -------------------------------------------------


def similar_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest popular movies of each popular movie by rating cosine."""
    return similar_movies(clean_ratings(tables.ratings(spark, tables_dir)))


def co_rating_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies grouped into components linked by at least five shared raters."""
    return co_rating_components(clean_ratings(tables.ratings(spark, tables_dir)))


# --- expected-result SQL (DuckDB dialect) ----------------------------------------------------

SIMILAR_MOVIES_SQL = """
WITH r AS (
  SELECT user_id, movie_id, CAST(round(rating * 10000) AS BIGINT) AS u FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC NULLS LAST, rating DESC) = 1
), p AS (
  SELECT movie_id, sum(u * u) AS sq FROM r GROUP BY movie_id HAVING count(*) >= 50
), rp AS (SELECT r.* FROM r JOIN p USING (movie_id)),
pairs AS (
  SELECT a.movie_id, b.movie_id AS other_id, count(*) AS co_raters, sum(a.u * b.u) AS dot
  FROM rp a JOIN rp b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY 1, 2 HAVING count(*) >= 10
), s AS (
  SELECT pairs.movie_id, other_id, co_raters,
         dot / sqrt(CAST(pa.sq AS DOUBLE) * CAST(pb.sq AS DOUBLE)) AS similarity
  FROM pairs JOIN p pa ON pa.movie_id = pairs.movie_id JOIN p pb ON pb.movie_id = pairs.other_id
)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_id) AS INTEGER) AS sim_rank,
       other_id, co_raters, similarity
FROM s QUALIFY sim_rank <= 10
"""
