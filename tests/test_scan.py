"""The skew-safe ordered scan against a direct computation."""

import random
from collections import defaultdict

import pytest

from encore.operators.scan import ordered_scan


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot group holds about half of the rows, so it spans many tasks.
        g = "hot" if rnd.random() < 0.5 else f"g{rnd.randint(0, 40)}"
        rows.append((g, rnd.randint(0, 500), i, rnd.choice([None, -3, 0, 1, 5, 9]), rnd.randint(-100, 100)))
    return rows


def _expected(rows):
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    out = {}
    for g, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        s, m = 0, None
        for pos, r in enumerate(rs, 1):
            s += r[3] or 0
            out[r[2]] = (pos, s, m)
            m = r[4] if m is None else max(m, r[4])
    return out


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_positions_sums_and_previous_max(spark, parts):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, t int, id long, v int, w int")
    got = ordered_scan(df, ["g"], ["t", "id"], sum_cols=["v"], max_cols=["w"], num_partitions=parts)
    want = _expected(rows)
    seen = 0
    for r in got.collect():
        assert (r["_scan_pos"], r["_scan_sum_v"], r["_scan_prevmax_w"]) == want[r["id"]], r
        seen += 1
    assert seen == len(rows)


def test_two_group_columns(spark):
    rows = [("a", "x", 1, 1), ("a", "x", 2, 2), ("a", "y", 1, 3), ("b", "x", 5, 4), ("a", "x", 0, 5)]
    df = spark.createDataFrame(rows, "l string, g string, t int, v int")
    got = {r["v"]: r["_scan_pos"] for r in ordered_scan(df, ["l", "g"], ["t"], num_partitions=3).collect()}
    assert got == {5: 1, 1: 2, 2: 3, 3: 1, 4: 1}
