"""Co-rating counts, cosine neighbours and co-rating components against brute force."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest
from oracle import diff, duck_rows
from support import data_dir

from cinelake.operators.cooccurrence import co_occurrence
from cinelake.operators.graph import connected_components
from cinelake.plans import neighbors


@pytest.mark.parametrize("chunk", [1, 3, 128])
def test_co_occurrence_matches_all_pairs_even_for_a_heavy_user(spark, chunk):
    # user 0 rated every movie: the chunk pairs must still give each pair once
    rows = [(0, m, float(m % 5 + 1)) for m in range(40)]
    rows += [(u, m, float((u + m) % 5 + 1)) for u in range(1, 30) for m in range(40) if (u * m) % 7 == 1]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    got = {(r.item_a, r.item_b): (r.shared, r.dot) for r in co_occurrence(df, value="rating", chunk=chunk).collect()}
    by_user = defaultdict(dict)
    for u, m, r in rows:
        by_user[u][m] = r
    expect = defaultdict(lambda: [0, 0.0])
    for items in by_user.values():
        for a, b in itertools.combinations(sorted(items), 2):
            expect[(a, b)][0] += 1
            expect[(a, b)][1] += items[a] * items[b]
    assert got == {k: (v[0], v[1]) for k, v in expect.items()}


def test_components_are_the_smallest_reachable_id(spark):
    edges = spark.createDataFrame([(5, 9), (9, 2), (7, 8), (11, 12), (12, 13), (13, 14), (14, 3)], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in [2, 3, 5, 7, 8, 9, 11, 12, 13, 14, 20]], "id long")
    got = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert got == {2: 2, 5: 2, 9: 2, 7: 7, 8: 7, 3: 3, 11: 3, 12: 3, 13: 3, 14: 3, 20: 20}


def test_components_of_a_long_shuffled_path(spark):
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(itertools.pairwise(ids)), "src long, dst long")
    vertices = spark.range(1000)
    assert {r.component for r in connected_components(vertices, edges).collect()} == {0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_movies_match_sql(spark, folder):
    d = data_dir(folder)
    assert diff(neighbors.similar_movies_job(spark, d), d, neighbors.SIMILAR_MOVIES_SQL) is None


def test_co_rating_components_match_union_find(spark):
    d = data_dir("sf0.01")
    _, links = duck_rows(
        d,
        """
        WITH r AS (
          SELECT user_id, movie_id FROM ratings
          WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
            AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
          GROUP BY ALL
        )
        SELECT a.movie_id, b.movie_id FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
        GROUP BY 1, 2 HAVING count(*) >= 5
        """,
    )
    _, movies = duck_rows(
        d,
        """SELECT DISTINCT movie_id FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
           AND rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0""",
    )
    parent = {m: m for (m,) in movies}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    expect = {m: find(m) for m in parent}
    got = {r.movie_id: r.component_id for r in neighbors.co_rating_components_job(spark, d).collect()}
    assert got == expect
