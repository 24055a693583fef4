"""Reusable DataFrame operators."""

from cinelake.operators.aggregates import (
    count_groups,
    count_rows,
    finish_parts,
    merge_parts,
    rating_parts,
    rating_stats_parts,
)
from cinelake.operators.dedup import Prefer, dedup
from cinelake.operators.filters import (
    in_range,
    min_support,
    require,
    required,
    valid_movie_rows,
    valid_rating_rows,
)
from cinelake.operators.joins import enrich, explode_tags, fanout, movie_genres
from cinelake.operators.project import project
from cinelake.operators.ranking import positions, rank_within, sort, top_k, top_n_per_group, with_position

__all__ = [
    "Prefer",
    "count_groups",
    "count_rows",
    "dedup",
    "enrich",
    "explode_tags",
    "fanout",
    "finish_parts",
    "in_range",
    "merge_parts",
    "min_support",
    "movie_genres",
    "positions",
    "project",
    "rank_within",
    "rating_parts",
    "rating_stats_parts",
    "require",
    "required",
    "sort",
    "top_k",
    "top_n_per_group",
    "valid_movie_rows",
    "valid_rating_rows",
    "with_position",
]
