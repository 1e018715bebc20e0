"""Version-link walks checked against a plain Python walk."""

import os

import duckdb

from addrsync.operators.records import active_successor


def _brute_force(rows):
    by_id, objs = {}, {}
    for i, o, n, a in rows:
        by_id.setdefault(i, (o, n, a))
        objs.setdefault(o, []).append((i, a))
    out = {}
    for o, rs in objs.items():
        if any(a for _, a in rs):
            out[o] = o
            continue
        cur, seen, res = max(i for i, _ in rs), set(), None
        seen.add(cur)
        while True:
            n = by_id[cur][1]
            if n is None or n == 0 or n not in by_id or n in seen:
                break
            seen.add(n)
            cur = n
            if by_id[cur][2]:
                res = by_id[cur][0]
                break
        out[o] = res
    return out


def test_active_successor_matches_walk(spark, data_root):
    path = os.path.join(data_root, "odd", "addr_obj.parquet")
    want = _brute_force(duckdb.sql(f"SELECT id, objectid, nextid, isactive FROM '{path}'").fetchall())
    got = {r.objectid: r.active_objectid for r in active_successor(spark.read.parquet(path)).collect()}
    assert got == want


def test_successor_cycle_gives_null(spark):
    rows = [(1, 100, 2, False), (2, 200, 1, False), (3, 300, 4, False), (4, 400, None, True)]
    df = spark.createDataFrame(rows, "id bigint, objectid bigint, nextid bigint, isactive boolean")
    got = {r.objectid: r.active_objectid for r in active_successor(df).collect()}
    assert got == {100: None, 200: None, 300: 400, 400: 400}
