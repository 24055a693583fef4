"""Every job with a expected-result SQL statement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest
from support import data_dir
from oracle import diff

from cinelake.plans import (
    analytics,
    catalog,
)

ORDERED = {"sort_multi_key"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_global_order_matches_sql(spark, folder):
    tables_dir = data_dir(folder)
    assert diff(analytics.sort_multi_key_job(spark, tables_dir), tables_dir, analytics.SORT_MULTI_KEY_SQL, ordered=True) is None
    assert diff(analytics.genre_stats_job(spark, tables_dir), tables_dir, analytics.GENRE_STATS_SQL, ordered=True) is None
