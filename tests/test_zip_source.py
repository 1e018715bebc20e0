"""Release archives read out of ZIP files give the same records as the landed lines."""

import os
import tempfile
import zipfile

import duckdb

from addrsync.sources.archive import archive_scan
from addrsync.sources.zip_archive import read_archives, split_elements


def test_split_elements_across_chunks():
    chunks = ['<?xml version="1.0"?><A><B X="1', '" /><B X="2" />', "</A>"]
    assert list(split_elements(chunks)) == ['<?xml version="1.0"?>', "<A>", '<B X="1" />', '<B X="2" />', "</A>"]


def test_zip_round_trip(spark, small_dir):
    lines_path = os.path.join(small_dir, "archive_lines.parquet")
    rows = duckdb.sql(
        f"SELECT DISTINCT version_id, archive, member, line_no, line FROM '{lines_path}' "
        "WHERE version_id IN (SELECT max(version_id) FROM '{0}' WHERE archive = 'delta')".format(lines_path)
        + " AND archive = 'delta' ORDER BY member, line_no"
    ).fetchall()
    version = rows[0][0]
    folder = tempfile.mkdtemp(prefix="zip-")
    path = os.path.join(folder, f"{version}_delta.zip")
    members = {}
    for _, _, member, _, line in rows:
        members.setdefault(member, []).append(line)
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for member, body in members.items():
            zf.writestr(member, "".join(body))  # archives hold each member on one line
    got = archive_scan(read_archives(spark, [path]))
    want = archive_scan(spark.read.parquet(lines_path).where(f"version_id = {version} AND archive = 'delta'"))
    key = lambda r: (r.member, r.line_no, tuple(sorted(r.attrs.items())))
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_records_are_numbered_within_their_member(spark, small_dir, monkeypatch):
    from collections import defaultdict

    from addrsync.plans import queries
    from addrsync.sources import archive

    monkeypatch.setattr(archive, "ORDINAL_BLOCK", 7)
    got = queries.xml_records(spark, small_dir)
    assert got.columns == ["version_id", "member", "table", "ordinal", "attrs"]
    members = defaultdict(list)
    for r in archive_scan(spark.read.parquet(os.path.join(small_dir, "archive_lines.parquet"))).collect():
        members[r.version_id, r.member, r.table].append((r.line_no, sorted(r.attrs.items())))
    want = {(*m, k): attrs for m, records in members.items() for k, (_, attrs) in enumerate(sorted(records), 1)}
    assert {(r.version_id, r.member, r.table, r.ordinal): sorted(r.attrs.items()) for r in got.collect()} == want


def test_markup_is_not_cut_inside_quotes():
    from addrsync.sources.zip_archive import split_elements

    assert list(split_elements(['<A N="x>', 'y" /><B', " M='>' />"])) == ['<A N="x>y" />', "<B M='>' />"]
