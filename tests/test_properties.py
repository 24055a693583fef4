"""Property checks on generated rows: cleaning and merging against direct Python versions."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelake import schemas
from cinelake.plans.analytics import top_rated
from cinelake.plans.cleaning import clean_movies, clean_ratings

ratings_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 4)),
        st.one_of(st.none(), st.integers(0, 4)),
        st.one_of(
            st.none(),
            st.sampled_from([0.5, 1.0, 2.25, 3.7, 4.0, 5.0, 0.2, 6.0, float("nan"), float("inf")]),
        ),
        st.one_of(st.none(), st.integers(0, 3)),
    ),
    max_size=40,
)
movie_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 5)),
        st.one_of(st.none(), st.sampled_from(["", " ", "A (1999)", "B", "A (1999) (2001)", "Ö (0042)"])),
        st.one_of(st.none(), st.sampled_from(["", "X", "X|Y", "Y||X"])),
    ),
    max_size=20,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _valid(r):
    return r is not None and not math.isnan(r) and 0.5 <= r <= 5.0


@SETTINGS
@given(rows=ratings_rows)
def test_clean_ratings_keeps_the_preferred_valid_row(spark, rows):
    got = {(r.user_id, r.movie_id): (r.rating, r.epoch_s) for r in clean_ratings(spark.createDataFrame(rows, schemas.RATINGS)).collect()}
    best = {}
    for u, m, r, e in rows:
        if u is None or m is None or not _valid(r):
            continue
        key = (e is not None, e if e is not None else 0, r)
        if (u, m) not in best or key > best[(u, m)][0]:
            best[(u, m)] = (key, (r, e))
    assert got == {k: v[1] for k, v in best.items()}


@SETTINGS
@given(rows=movie_rows)
def test_clean_movies_keeps_the_lowest_title_then_genres(spark, rows):
    got = {r.movie_id: (r.title, r.genres) for r in clean_movies(spark.createDataFrame(rows, schemas.MOVIES)).collect()}
    best = {}
    for m, t, g in rows:
        if m is None or t is None or t == "":
            continue
        key = (t, g is None, g or "")
        if m not in best or key < best[m][0]:
            best[m] = (key, (t, g))
    assert got == {k: v[1] for k, v in best.items()}


@SETTINGS
@given(rows=ratings_rows)
def test_top_rated_never_lists_unknown_movies_and_is_ordered(spark, rows):
    ratings = clean_ratings(spark.createDataFrame(rows, schemas.RATINGS))
    movies = clean_movies(spark.createDataFrame([(0, "Zero", "X"), (2, "Two", None)], schemas.MOVIES))
    got = top_rated(ratings, movies, min_votes=1, k=3).collect()
    assert all(r.movie_id in (0, 2) for r in got)
    keys = [(-r.avg_rating, -r.vote_count, r.movie_id) for r in got]
    assert keys == sorted(keys)
