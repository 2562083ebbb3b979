"""The two-level ordered scan equals a plain per-key scan, including a key spanning many buckets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from encore.operators.ordered import ordered_scan


def test_previous_and_running_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for key, n in (("hot", 400), ("a", 5), ("b", 1), ("c", 30)):
        for _ in range(n):
            rows.append((key, rng.randint(0, 50_000), rng.choice(["x", "y", None]), rng.randint(0, 1)))
    df = spark.createDataFrame(rows, "k string, t long, v string, f int")
    out = ordered_scan(df, ["k"], [F.col("t"), F.col("v")], F.floor(F.col("t") / 1000), previous=["v", "t"], running=["f"])
    got = out.collect()
    assert len(got) == len(rows)

    def sort_key(r):
        return (r[1], (r[2] is not None, r[2] or ""))

    by_key: dict[str, list] = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    expected_prev, expected_run = {}, {}
    for key, items in by_key.items():
        items.sort(key=sort_key)
        total = 0
        for i, r in enumerate(items):
            total += r[3]
            prev = items[i - 1] if i else None
            expected_prev.setdefault((key, r[1], r[2]), set()).add((prev[1], prev[2]) if prev else None)
            expected_run.setdefault((key, r[1], r[2]), set()).add(total)
    for r in got:
        k = (r["k"], r["t"], r["v"])
        prev = (r["prev_t"], r["prev_v"]) if r["has_prev"] else None
        # rows equal in every order column may come in either order
        if len(expected_prev[k]) == 1:
            assert prev in expected_prev[k]
            assert r["run_f"] in expected_run[k]


def test_gap_sessions_match_brute_force(spark):
    from encore.operators.ordered import gap_sessions

    rng = random.Random(11)
    rows = []
    for key, n in (("hot", 600), ("a", 7), ("b", 1)):
        t = 0
        for _ in range(n):
            t += rng.choice([0, 1, 5, 30, 31, 200, 2000])
            rows.append((key, t))
    df = spark.createDataFrame(rows, "k string, t long")
    got = gap_sessions(df, ["k"], "t", 30, F.floor(F.col("t") / 100)).collect()
    expected = {}
    for key in {r[0] for r in rows}:
        ts = sorted(t for k, t in rows if k == key)
        n, prev = 0, None
        for t in ts:
            if prev is None or t - prev > 30:
                n += 1
            expected.setdefault((key, t), set()).add(n)
            prev = t
    assert len(got) == len(rows)
    for r in got:
        assert r["session_no"] in expected[(r["k"], r["t"])]
