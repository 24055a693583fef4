"""Row filters: required fields, value ranges and post-aggregate support thresholds.

All are plain ``where`` clauses, so Catalyst pushes them into the Parquet scan
(``PushedFilters``) whenever they sit directly above it.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import is_valid_rating


def required(not_null: Iterable[str] = (), not_empty: Iterable[str] = ()) -> Column:
    """Predicate: every ``not_null`` column is set and every ``not_empty`` one is set and not ''."""
    conds = [F.col(c).isNotNull() for c in not_null]
    conds += [F.col(c).isNotNull() & (F.col(c) != F.lit("")) for c in not_empty]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def require(df: DataFrame, not_null: Iterable[str] = (), not_empty: Iterable[str] = ()) -> DataFrame:
    """Keep rows whose listed columns are present (and, for ``not_empty``, not the empty string).

    Values are not trimmed: a single space is a present title.
    """
    return df.where(required(not_null, not_empty))


def in_range(df: DataFrame, col: str, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """Keep rows whose ``col`` is inside the closed range [lo, hi] (null, NaN, infinity fail)."""
    return df.where(is_valid_rating(col, lo, hi))


def min_support(stats: DataFrame, min_votes: int, count_col: str = "vote_count") -> DataFrame:
    """HAVING-style filter: keep aggregates with at least ``min_votes`` in ``count_col``."""
    return stats.where(F.col(count_col) >= F.lit(min_votes))


def valid_movie_rows(movies: DataFrame) -> DataFrame:
    """Raw movie rows with an id and a title that is neither null nor ''."""
    return require(movies, not_null=["movie_id"], not_empty=["title"])


def valid_rating_rows(ratings: DataFrame, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """Raw ratings with both ids and a rating inside [lo, hi]."""
    return in_range(require(ratings, not_null=["user_id", "movie_id"]), "rating", lo, hi)
