"""The top-rated chart at the end of each month, and how users stay over the months.

Charts of many months come from one scan: ratings become changes of votes per movie and month,
and running totals of these give every month's standing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions import rating_units, rounded_mean
from cinelake.operators import min_support, top_n_per_group, valid_rating_rows
from cinelake.plans.analytics import by_rounded_mean
from cinelake.plans.cleaning import clean_movies
from cinelake.plans.reports import utc_day
from cinelake.sources import tables

FIRST_MONTH = dt.date(2012, 1, 1)
LAST_MONTH = dt.date(2025, 12, 1)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def monthly_standings(ratings: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(month_number, movie_id, n, units): votes of every movie at the end of each month.

    A rating counts until its user rates the movie again. Ratings from before the first month count
    from there on; rows without a time never do. ``units`` adds up
    :func:`cinelake.functions.rating_units`.
    """
    start, end = (d.year * 12 + d.month - 1 for d in (first, last))
    after = dt.datetime((end + 1) // 12, (end + 1) % 12 + 1, 1, tzinfo=dt.timezone.utc)
    timed = valid_rating_rows(ratings).where(F.col("epoch_s") < int(after.timestamp()))
    month = F.greatest(_month_number(utc_day(F.col("epoch_s"))), F.lit(start)).alias("month_number")
    rows = timed.select("user_id", "movie_id", month, "epoch_s", rating_units("rating").alias("units"))
    # dealt once by user and movie, for the last rating in each month and for the one before it
    dealt = rows.repartition("user_id", "movie_id")
    latest = dealt.groupBy("user_id", "movie_id", "month_number").agg(F.max(F.struct("epoch_s", "units")).alias("w"))
    before = F.lag("w.units").over(Window.partitionBy("user_id", "movie_id").orderBy("month_number"))
    changes = latest.withColumn("before", before).groupBy("movie_id", "month_number").agg(
        F.count_if(F.col("before").isNull()).alias("n"), F.sum(F.col("w.units") - F.coalesce("before", F.lit(0))).alias("units")
    )
    # at most one row for each movie and month from here on
    by_month = Window.partitionBy("movie_id").orderBy("month_number")
    until = F.lead("month_number", 1, end + 1).over(by_month) - 1
    totals = changes.select("movie_id", "month_number", F.sum("n").over(by_month).alias("n"), F.sum("units").over(by_month).alias("units"), until.alias("until"))
    return totals.select(F.explode(F.sequence("month_number", "until")).alias("month_number"), "movie_id", "n", "units")


def chart_history(
    ratings: DataFrame, movies: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH, min_votes: int = 50, k: int = 20
) -> DataFrame:
    """The ``k`` best-rated catalog movies at the end of each month, as ``top_rated`` would give them.

    ``prev_rank`` is a movie's place one month earlier, ``months_in_chart`` the number of charts so far
    that hold it. Months in which no movie has ``min_votes`` have no rows.
    """
    standings = monthly_standings(ratings, first, last).withColumnRenamed("n", "vote_count")
    rated = min_support(standings, min_votes).withColumn("avg_rating", rounded_mean("units", "vote_count"))
    listed = rated.join(movies.select("movie_id"), "movie_id", "left_semi")
    chart = top_n_per_group(listed, "month_number", by_rounded_mean(), k, "chart_rank")
    by_month = Window.partitionBy("movie_id").orderBy("month_number")
    follows = F.lag("month_number").over(by_month) == F.col("month_number") - 1
    return chart.select(
        F.make_date((F.col("month_number") / 12).cast("int"), F.col("month_number") % 12 + 1, F.lit(1)).alias("month"),
        "chart_rank",
        "movie_id",
        "vote_count",
        "avg_rating",
        F.when(follows, F.lag("chart_rank").over(by_month)).alias("prev_rank"),
        F.row_number().over(by_month).cast("long").alias("months_in_chart"),
    )


def retention_cohorts(ratings: DataFrame) -> DataFrame:
    """How many users who began rating in a month still rate in each later month.

    Any valid rating with a time makes its user active in that UTC month. Rows
    are reduced to users and months before anything else, so repeats change nothing.
    """
    timed = valid_rating_rows(ratings).where(F.col("epoch_s").isNotNull()).withColumn("day", utc_day(F.col("epoch_s")))
    active = timed.select("user_id", F.trunc("day", "month").alias("month")).distinct().withColumn("month_number", _month_number(F.col("month")))
    began = Window.partitionBy("user_id")
    placed = active.withColumn("cohort", F.min("month_number").over(began))
    counts = placed.groupBy("cohort", (F.col("month_number") - F.col("cohort")).alias("months_since")).agg(
        F.count("*").alias("active_users"), F.min("month").alias("month")
    )
    # everyone is active in the month they began; one row for each pair of months
    of_cohort = Window.partitionBy("cohort")
    sized = counts.withColumn("cohort_users", F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(of_cohort))
    start = F.min("month").over(of_cohort)
    return sized.select(start.alias("cohort_month"), "months_since", "active_users", "cohort_users", (F.col("active_users") / F.col("cohort_users")).alias("share"))


# --- jobs over a folder of raw tables -------------------------------------------------


def top_rated_chart_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly top-20 charts from 2012 to 2025."""
    return chart_history(tables.ratings(spark, tables_dir), clean_movies(tables.movies(spark, tables_dir)))


def user_retention_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users of each monthly cohort in each month since it began."""
    return retention_cohorts(tables.ratings(spark, tables_dir))


# --- expected-result SQL (DuckDB dialect) over views named like the raw tables -----------

_VALID_SQL = """
SELECT user_id, movie_id, rating, epoch_s, make_timestamp(epoch_s * 1000000) AS rated_at FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND epoch_s IS NOT NULL
  AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
"""

# Every month's state is worked out anew from all earlier ratings.
TOP_RATED_CHART_HISTORY_SQL = f"""
WITH valid AS ({_VALID_SQL}),
months AS (SELECT CAST(unnest(generate_series(DATE '2012-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
state AS (
  SELECT month, user_id, movie_id, arg_max(rating, (epoch_s, rating)) AS rating
  FROM months JOIN valid ON rated_at < month + INTERVAL 1 MONTH GROUP BY ALL
),
stats AS (
  SELECT month, movie_id, count(*) AS vote_count, sum(CAST(round(rating * 10000) AS BIGINT)) AS units
  FROM state GROUP BY ALL HAVING count(*) >= 50
),
listed AS (
  SELECT *, ((2 * units + 100 * vote_count) // (200 * vote_count)) / 100.0 AS avg_rating FROM stats
  WHERE movie_id IN (SELECT movie_id FROM movies WHERE title IS NOT NULL AND title <> '')
),
chart AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY avg_rating DESC, vote_count DESC, movie_id) AS INTEGER) AS chart_rank
  FROM listed QUALIFY chart_rank <= 20
)
SELECT c.month, c.chart_rank, c.movie_id, c.vote_count, c.avg_rating, p.chart_rank AS prev_rank,
       count(*) OVER (PARTITION BY c.movie_id ORDER BY c.month) AS months_in_chart
FROM chart c LEFT JOIN chart p ON p.movie_id = c.movie_id AND p.month = c.month - INTERVAL 1 MONTH
"""

USER_RETENTION_COHORTS_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at) AS DATE) AS month FROM ({_VALID_SQL})),
placed AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort_month FROM active),
counts AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_users
  FROM placed GROUP BY ALL
)
SELECT cohort_month, months_since, active_users, cohort_users, active_users / cohort_users AS share
FROM counts JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM placed GROUP BY ALL) USING (cohort_month)
"""
