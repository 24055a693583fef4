"""Column expressions shared by the operators and jobs."""

from cinelake.functions.columns import (
    RATING_UNITS,
    decade_of,
    from_epoch,
    is_valid_rating,
    release_year,
    rating_units,
    rounded_mean,
    split_tags,
)

__all__ = [
    "RATING_UNITS",
    "decade_of",
    "from_epoch",
    "is_valid_rating",
    "release_year",
    "rating_units",
    "rounded_mean",
    "split_tags",
]
