"""Helpers shared by the tests: test-data folders and comparable rows."""

from __future__ import annotations

import os


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def plain_rows(df) -> list[tuple]:
    """Sorted rows with instants and dates as numbers: some lie beyond Python's datetime range."""
    from pyspark.sql import functions as F

    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}

    def plain(c):
        if kinds[c].startswith("timestamp"):
            return F.unix_micros(c).alias(c)
        if kinds[c] == "date":
            return F.unix_date(c).alias(c)
        return F.col(c)

    return sorted((tuple(r) for r in df.select(*[plain(c) for c in df.columns]).collect()), key=repr)
