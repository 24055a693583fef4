"""Streaming jobs over folders where small files land one after another."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.plans import feed as feed_plan
from cinelake.sources.parquet import write_table
from cinelake.streaming import reports

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def land(spark, df, folder, pieces):
    """Append ``df`` to ``folder`` as ``pieces`` files, one write after another."""
    tagged = df.withColumn("_p", F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))
    for p in range(pieces):
        tagged.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def made_up_feed(spark):
    # invented feed events: redeliveries, a late event, an invalid op and a clock ahead
    rows = []
    fid = 0
    for user in range(6):
        for k in range(8):
            fid += 1
            event = T0 + dt.timedelta(minutes=user * 50 + k * (10 if k % 4 else 45))
            received = event + dt.timedelta(seconds=30 if k != 5 else 9 * 24 * 3600)
            op = "delete" if k == 3 else ("Rate " if k == 2 else "rate")
            rating = None if op == "delete" else 0.5 + (user + k) % 10 / 2
            rows.append((fid, user, k % 3, rating, op, event, received, "web"))
            if k == 1:
                rows.append((fid, user, k % 3, rating, op, event, received + dt.timedelta(minutes=3), "web"))
    rows.append((fid + 1, 1, 1, 3.0, "rerate", T0, T0, None))
    rows.append((fid + 2, 2, 2, 4.0, "rate", T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=1), "tv"))
    return spark.createDataFrame(rows, schemas.RATING_FEED)


def _valid_first(feed_rows):
    first = {}
    for r in feed_rows:
        op = (r.op or "").strip().lower()
        ok = op in ("rate", "delete") and r.event_at is not None and (
            op == "delete" or (r.rating is not None and 0.5 <= r.rating <= 5.0)
        )
        if ok and (r.feed_id not in first or r.received_at < first[r.feed_id][1].received_at):
            first[r.feed_id] = (op, r)
    return list(first.values())


def test_sessions_spanning_time_slices_are_chained(spark):
    # made-up events: one user active every 20 minutes across several slices, one session
    base = dt.datetime(2026, 1, 1, 22, 0, 0)
    rows = [(i, 1, 1, 3.0, "rate", base + dt.timedelta(minutes=20 * i), base, "web") for i in range(20)]
    rows += [(100, 1, 1, None, "delete", base + dt.timedelta(hours=30), base, "web")]
    rows += [(101, 2, 1, 4.0, "rate", base, base, "web"), (102, 2, 1, 4.0, "rate", base + dt.timedelta(minutes=30), base, "web")]
    events = feed_plan.valid_events(spark.createDataFrame(rows, schemas.RATING_FEED))
    got = sorted(tuple(r) for r in reports.user_sessions(events, bucket_hours=1).collect())
    last = base + dt.timedelta(minutes=20 * 19)
    assert got == [
        (1, base, last + dt.timedelta(minutes=30), 20, 20),
        (1, base + dt.timedelta(hours=30), base + dt.timedelta(hours=30, minutes=30), 1, 0),
        (2, base, base + dt.timedelta(minutes=30), 1, 1),
        (2, base + dt.timedelta(minutes=30), base + dt.timedelta(minutes=60), 1, 1),
    ]
