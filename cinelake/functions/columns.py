"""Scalar column expressions. All are built-in Spark expressions, so they stay
inside whole-stage code generation and never call Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First '(' + exactly four ASCII digits + ')' anywhere in a title is its release year.
YEAR_IN_TITLE = r"\(([0-9]{4})\)"

# Ratings are summed as whole ten-thousandths of a star so that means can be
# rounded exactly (half up) with integer arithmetic, at any row count.
RATING_UNITS = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(title: Column | str) -> Column:
    """Integer year of the first parenthesised four-digit group of a title, else null.

    ``'A (1984) (2005)'`` gives 1984, ``'D (0042)'`` gives 42, and a bare year or a
    range gives null. Never fails: no match yields null rather than a cast error.
    """
    t = _col(title)
    digits = F.regexp_extract(t, YEAR_IN_TITLE, 1)
    return F.when(digits != "", digits.cast("int")).cast("int")


def from_epoch(seconds: Column | str) -> Column:
    """Unix seconds to an instant, with no time-zone round trip; null stays null."""
    return F.timestamp_seconds(_col(seconds))


def split_tags(tags: Column | str, sep: str = "|") -> Column:
    """Split on a literal separator, keeping empty pieces and repeats, no trimming."""
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(_col(tags), pattern, -1)


def is_valid_rating(rating: Column | str, lo: float = 0.5, hi: float = 5.0) -> Column:
    """True for a non-null rating inside the closed range [lo, hi]; NaN and infinity fail."""
    r = _col(rating)
    return r.isNotNull() & ~F.isnan(r) & (r >= F.lit(lo)) & (r <= F.lit(hi))


def rating_units(rating: Column | str) -> Column:
    """A rating as a whole number of ten-thousandths of a star."""
    return F.round(_col(rating) * F.lit(RATING_UNITS)).cast("long")


def rounded_mean(units_sum: str, count: str, scale: int = 2) -> Column:
    """Exact mean ``units_sum / (count * RATING_UNITS)`` rounded half up to ``scale`` decimals.

    Both arguments name long columns (a sum of :func:`rating_units` and a row
    count). Integer division keeps the result exact whatever the counts are:
    20 ratings adding up to 84.5 give 4.23.
    """
    step = RATING_UNITS // 10**scale
    num = f"(2 * `{units_sum}` + {step} * `{count}`)"
    den = f"(2 * {step} * `{count}`)"
    return (F.expr(f"{num} div {den}") / F.lit(10**scale)).cast("double")


def decade_of(year: Column | str) -> Column:
    """Year minus its remainder modulo 10; null stays null."""
    y = _col(year)
    return (y - F.pmod(y, F.lit(10))).cast("int")
