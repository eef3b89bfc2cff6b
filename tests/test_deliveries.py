"""Stats of one delivery become one row before the feed is dealt to tasks."""

import datetime as dt

import pyarrow as pa

from rotolab.operators import cleaning
from rotolab.operators.feed import FEED_STATS
from rotolab.sources.tables import FEED_SCHEMA

NOON = dt.datetime(2025, 4, 2, 12)


def row(team, stat, value, at=NOON):
    return (FEED_STATS.index(stat), value, dt.date(2025, 4, 1), team, None, "Nine", "date", stat, 1, 2025, at)


def test_rows_of_a_delivery_are_joined_before_the_shuffle(spark):
    # Made up for the test: b's rows lie apart and one comes twice, a's later delivery corrects R.
    rows = [row("a", "R", "3"), row("b", "R", "1"), row("a", "AVG", "2/8"), row("a", "K", "7"), row("b", "K", "2"), row("b", "K", "2"), row("a", "R", "4", NOON + dt.timedelta(days=1))]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    found = {(r.team_key, r.fetched_at): r for r in cleaning.deliveries(feed).collect()}
    assert len(found) == 3
    first = found["a", NOON]
    assert (first.num_R, first.h, first.ab, first.num_K, first.num_SB) == (3.0, 2, 8, 7.0, None)
    assert first.has == sum(1 << FEED_STATS.index(s) for s in ("R", "AVG", "K"))
    days = cleaning.team_days(feed).groupBy("team_key").max("v_r", "v_k", "v_ab").collect()
    assert {tuple(d) for d in days} == {("a", 4.0, 7.0, 8.0), ("b", 1.0, 2.0, None)}


def test_neighbouring_stats_share_a_row():
    n = len(FEED_STATS)
    same = {"league_id": 1, "season": 2025, "team_key": "a", "date": dt.date(2025, 4, 1), "manager": None, "team_name": "Nine", "fetched_at": NOON}
    rows = [same | {"stat": i % n, "stat_id": i, "num": float(i), "whole": i, "ab": None, "ip_decimal": None} for i in range(n + 1)]
    kinds = pa.schema([("stat", pa.int32()), ("stat_id", pa.int32()), ("num", pa.float64()), ("whole", pa.int64()), ("ab", pa.int64()), ("ip_decimal", pa.float64()), ("league_id", pa.int64()), ("season", pa.int32()), ("team_key", pa.string()), ("date", pa.date32()), ("manager", pa.string()), ("team_name", pa.string()), ("fetched_at", pa.timestamp("us"))])
    joined = pa.Table.from_batches(cleaning.beside([pa.RecordBatch.from_pylist(rows, kinds)])).to_pylist()
    assert [r["has"] for r in joined] == [(1 << n) - 1, 1]
    assert [joined[0][f"num_{s}"] for s in FEED_STATS[1:]] == [float(i) for i in range(1, n)]
