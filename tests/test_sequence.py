"""Day-split ordered scans agree with a brute-force scan over whole keys."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from meteolake.operators.sequence import carry_forward, previous_row
from meteolake.plans.timeseries import reporting_sessions


def _random_rows(n=600, seed=3):
    rng = random.Random(seed)
    start = datetime(2016, 1, 1)
    rows, seen = [], set()
    while len(rows) < n:
        city = rng.choice(["A", "B", "C"])
        # Bursts and multi-day silences so some day buckets are empty.
        t = start + timedelta(seconds=rng.choice([rng.randint(0, 40 * 86400), rng.randint(0, 3 * 86400)]))
        if (city, t) in seen:
            continue
        seen.add((city, t))
        rows.append((city, t, rng.choice([None, 1.0, 2.0, 3.0])))
    return rows


def test_previous_row_and_carry_forward(spark):
    rows = _random_rows()
    df = spark.createDataFrame(rows, "city string, ts timestamp_ntz, v double")
    got = {(r.city, r.ts): (r.prev_ts, r.prev_v, r.v_filled) for r in
           carry_forward(previous_row(df, ["city"], "ts", ["v"]), ["city"], "ts", "v").collect()}
    expected = {}
    for city in {r[0] for r in rows}:
        seq = sorted(r for r in rows if r[0] == city)
        last = None
        for i, (_, t, v) in enumerate(seq):
            if v is not None:
                last = v
            prev = seq[i - 1] if i else None
            expected[(city, t)] = (prev[1] if prev else None, prev[2] if prev else None, last)
    assert got == expected


def test_sessions_match_brute_force(spark):
    rows = _random_rows(800, seed=11)
    df = spark.createDataFrame([(c, t) for c, t, _ in rows], "city string, ts_utc timestamp_ntz")
    got = sorted(tuple(r) for r in reporting_sessions(df, 3).collect())
    expected = []
    for city in sorted({r[0] for r in rows}):
        times = sorted(t for c, t, _ in rows if c == city)
        s = e = times[0]
        n = 1
        for t in times[1:]:
            if t - e > timedelta(hours=3):
                expected.append((city, s, e, n))
                s, n = t, 0
            e = t
            n += 1
        expected.append((city, s, e, n))
    assert got == sorted(expected)


def test_fine_buckets_give_the_same_answer(spark):
    rows = _random_rows(700, seed=21)
    df = spark.createDataFrame(rows, "city string, ts timestamp_ntz, v double")
    coarse = {(r.city, r.ts): (r.prev_ts, r.v_filled) for r in
              carry_forward(previous_row(df, ["city"], "ts", ["v"]), ["city"], "ts", "v").collect()}
    fine_df = carry_forward(previous_row(df, ["city"], "ts", ["v"], rows_per_bucket=7),
                            ["city"], "ts", "v", rows_per_bucket=5)
    fine = {(r.city, r.ts): (r.prev_ts, r.v_filled) for r in fine_df.collect()}
    assert fine == coarse


def test_trailing_totals_brute_force(spark):
    from meteolake.operators.sequence import trailing_totals
    rows = [(c, int(t.timestamp()), v if v is not None else 0.5) for c, t, v in _random_rows(500, seed=4)]
    df = spark.createDataFrame(rows, "city string, s long, v double")
    got = {(r.city, r.s): (r.win_v, r.win_n) for r in
           trailing_totals(df.withColumn("n", F.lit(1).cast("long")), ["city"], "s", ["v", "n"], 86400).collect()}
    for c, s, _ in rows:
        inside = [v for c2, s2, v in rows if c2 == c and s - 86400 < s2 <= s]
        wv, wn = got[(c, s)]
        assert wn == len(inside) and abs(wv - sum(inside)) < 1e-9
