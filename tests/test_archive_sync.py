"""Archive parsing, release planning and upserts."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from addrsync.operators import sync as S
from addrsync.sources import archive as AR

LINES = "version_id bigint, archive string, member string, line_no bigint, line string, landed_at timestamp"
T0 = dt.datetime(2024, 1, 1)


def _lines(spark, rows):
    return spark.createDataFrame([(v, a, m, n, l, T0) for v, a, m, n, l in rows], LINES)


def test_scan_decodes_and_keeps_values(spark):
    m = "61/AS_HOUSES_20240101_x.XML"
    rows = [
        (1, "full", m, 1, "﻿<?xml version=\"1.0\" encoding=\"utf-8\"?>"),
        (1, "full", m, 2, "<HOUSES>"),
        (1, "full", m, 3, '<HOUSE ID="1" HOUSENUM="007" A="" B="NULL" C="x &amp;quot; &lt;y&gt; &amp; z" D=" 5 " />'),
        (1, "full", m, 4, "</HOUSES>"),
        (1, "full", "AS_ROOM_TYPES_20240101_y.XML", 1, "<ROOMTYPES />"),
        (1, "full", "61/AS_MUN_HIERARCHY_20240101_z.XML", 1, '<ITEM ID="1" />'),
        (1, "full", "61/AS_HOUSES_20240101_w.xml", 1, '<HOUSE ID="2" />'),
        (1, "full", m, 3, '<HOUSE ID="1" HOUSENUM="007" A="" B="NULL" C="x &amp;quot; &lt;y&gt; &amp; z" D=" 5 " />'),
    ]
    out = AR.archive_scan(_lines(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.region, r.table, r.line_no) == (61, "houses", 3)
    assert r.attrs == {"ID": "1", "HOUSENUM": "007", "A": "", "B": "NULL", "C": 'x &quot; <y> & z', "D": " 5 "}


def test_members_compare_regions_as_integers(spark):
    rows = [(1, "delta", f"{r}/AS_HOUSES_20240101_a.XML", 1, "<X />") for r in ("01", "11", "31", "61")]
    got = {(r.region, r.table) for r in AR.archive_members(_lines(spark, rows)).collect()}
    assert got == {(1, "houses"), (11, "houses"), (31, "houses"), (61, "houses")}


def test_lines_round_trip_through_text_files(spark):
    rows = [(1, "full", "61/AS_HOUSES_20240101_x.XML", i, f'<HOUSE ID="{i}"\tX="a" />') for i in range(1, 30)]
    rows += [(2, "delta", "AS_HOUSE_TYPES_20240102_y.XML", 1, "<HOUSETYPES />")]
    lines = AR.archive_to_lines_frame(_lines(spark, rows))
    out = tempfile.mkdtemp(prefix="lines-")
    AR.write_lines(lines, os.path.join(out, "t"))
    back = AR.read_lines(spark, os.path.join(out, "t")).select(*lines.columns)
    assert sorted(back.collect()) == sorted(lines.collect())


def test_xml_reader_matches_line_scan(spark):
    folder = tempfile.mkdtemp(prefix="xml-")
    body = ['<?xml version="1.0" encoding="utf-8"?>', "<HOUSES>", '<HOUSE ID="1" HOUSENUM="007" A="" />',
            '<HOUSE ID="2" HOUSENUM="x &amp; y" />', "</HOUSES>"]
    with open(os.path.join(folder, "AS_HOUSES_1.XML"), "w", encoding="utf-8") as f:
        f.write("\n".join(body))
    got = sorted(tuple(sorted(r.attrs.items())) for r in AR.xml_records(spark, folder, "HOUSE", ["ID", "HOUSENUM", "A"]).collect())
    scan = AR.archive_scan(_lines(spark, [(1, "full", "61/AS_HOUSES_1.XML", i + 1, l) for i, l in enumerate(body)]))
    want = sorted(tuple(sorted(r.attrs.items())) for r in scan.collect())
    assert got == want


MANIFEST = "version_id bigint, export_date date, delta_url string, full_url string, first_fetched_at timestamp, delta_file string, full_file string"


def _manifest(spark, versions):
    rows = [(v, dt.date(2024, 1, 1), "u", "u", T0, d, f) for v, d, f in versions]
    return spark.createDataFrame(rows, MANIFEST)


def test_pending_stops_before_a_missing_delta(spark):
    m = _manifest(spark, [(1, "d1", "f1"), (2, "d2", None), (3, None, None), (4, "d4", None)])
    state = spark.createDataFrame([(0, 1), (5, None)], "region int, version_sync bigint")
    got = sorted(tuple(r) for r in S.pending_changes(m, state).collect())
    assert got == [(0, 2, "delta", 1), (5, 1, "full", 1), (5, 2, "delta", 2)]
    gaps = sorted(tuple(r) for r in S.pending_changes(m, state, allow_gaps=True).collect())
    assert (0, 4, "delta", 2) in gaps


def test_manifest_appends_only_newer_entries(spark):
    rows = [
        (dt.datetime(2024, 1, 1), 1, "2024.01.05", "t", "du", "fu", "d1", None),
        (dt.datetime(2024, 1, 8), 1, "2024.01.05", "t", "du", "fu", "d1", "f1"),
        (dt.datetime(2024, 1, 8), 2, "2024.01.12", "t", "du", "fu", "d2", None),
        (dt.datetime(2024, 1, 8), 2, "2024.01.12", "t", "du", "fu", "d2", None),
        (dt.datetime(2024, 1, 15), 0, "2023.12.29", "t", "du", "fu", None, None),
    ]
    rel = spark.createDataFrame(rows, "fetched_at timestamp, version_id bigint, export_date string, text_version string, "
                                      "delta_url string, full_url string, delta_file string, full_file string")
    got = {r.version_id: r for r in S.release_manifest(rel).collect()}
    assert set(got) == {1, 2}
    assert got[1].first_fetched_at == dt.datetime(2024, 1, 1) and got[1].full_file == "f1"
    assert got[2].export_date == dt.date(2024, 1, 12)


def _upsert_sequentially(base, deltas):
    rows = list(base)
    for release in deltas:
        keys = {(r, k) for r, k, _ in release if k is not None}
        rows = [x for x in rows if (x[0], x[1]) not in keys] + list(release)
    return sorted(rows, key=repr)


def test_replay_equals_sequential_upserts_and_is_idempotent(spark):
    rng = random.Random(7)
    schema = "region int, id bigint, v string"
    base = [(rng.choice([1, 11]), rng.randint(1, 6), f"b{i}") for i in range(12)]
    deltas = [[(rng.choice([1, 11]), rng.choice([None, 1, 2, 3, 7, 7]), f"d{s}-{i}") for i in range(5)] for s in range(4)]
    want = _upsert_sequentially(base, deltas)
    delta_rows = [(r, k, v, s + 1) for s, rel in enumerate(deltas) for r, k, v in rel]
    ddf = spark.createDataFrame(delta_rows, schema + ", seq int")
    once = S.replay(spark.createDataFrame(base, schema), ddf, ["id"])
    assert sorted([tuple(r) for r in once.collect()], key=repr) == want
    # Re-applying the newest release changes nothing for its non-NULL keys
    # (NULL-key rows match nothing, so a replay would add them again).
    last = ddf.where((F.col("seq") == 4) & F.col("id").isNotNull())
    again = S.replay(once, last, ["id"])
    assert sorted([tuple(r) for r in again.collect()], key=repr) == want


def test_typing_rules(spark):
    recs = spark.createDataFrame(
        [({"ID": "5", "ISACTIVE": "1", "STARTDATE": "2024-01-02", "OBJECTGUID": "ABC", "HOUSENUM": "", "HOUSETYPE": ""}, 3)],
        "attrs map<string,string>, region int",
    )
    cols = [("id", "bigint"), ("isactive", "boolean"), ("startdate", "date"), ("objectguid", "string"), ("housenum", "string"),
            ("housetype", "bigint"), ("addnum1", "string"), ("region", "int")]
    r = S.conform(recs, cols).collect()[0]
    assert tuple(r) == (5, True, dt.date(2024, 1, 2), "abc", "", None, None, 3)


def test_snapshot_parses_lines_once(spark):
    line = '<HOUSE ID="1" OBJECTID="5" HOUSENUM="a &amp; b" />'
    scan = AR.archive_scan(_lines(spark, [(7, "full", f"{r}/AS_HOUSES_20240101_a.XML", 1, line) for r in ("61", "62")]))
    typed = {t: spark.createDataFrame([], "id bigint, objectid bigint, housenum string, kind string, region int") for t in S.REGIONAL_TARGETS.values()}
    manifest = spark.createDataFrame([(7, "full.zip")], "version_id bigint, full_file string")
    state = spark.createDataFrame([(61, None), (62, 3)], "region int, version_sync bigint")
    rows, counts, version = S.snapshot_rows(scan, typed, manifest, state)
    assert version == 7 and [tuple(r) for r in counts.collect()] == [(61, "houses", 1)]
    assert [tuple(r) for r in rows["houses"].collect()] == [(1, 5, "a & b", None, 61)]
    assert "regexp_extract_all" not in rows["houses"]._jdf.queryExecution().executedPlan().toString()
