"""A registry from nothing, across sessions, compared with records applied one release at a time."""

import datetime as dt
import re
import tempfile
from collections import Counter

from addrsync.plans import queries
from addrsync.sources.archive import archive_scan, distinct_lines

RELEASES = "fetched_at timestamp, version_id bigint, export_date string, text_version string, delta_url string, full_url string, delta_file string, full_file string"
LINES = "version_id bigint, archive string, member string, line_no bigint, line string, landed_at timestamp"


def _expected(lines, releases, sample_region):
    """Every stored record after one update, from plain dictionaries."""
    latest = {}
    for r in sorted(releases, key=lambda r: r.fetched_at):
        latest[r.version_id] = r
    full = max(v for v, r in latest.items() if r.full_file)
    deltas = []
    for v in sorted(v for v in latest if v > full):
        if not latest[v].delta_file:
            break
        deltas.append(v)
    members = {}
    for r in lines:
        name = re.search(r"^(?:(\d+)/)?AS_(.+?)_\d", r.member)
        if r.member.endswith(".XML") and name and not re.search("NORMATIVE_DOCS|MUN_HIERARCHY|CHANGE_HISTORY", r.member):
            found = re.findall(r'([A-Z_a-z]+)="([^"]*)"', r.line) if not r.line.lstrip("﻿").startswith("<?") else []
            key = r.version_id, r.archive, int(name[1] or 0), name[2].lower(), r.member
            members.setdefault(key, {})[r.line_no] = dict(found)
    schema = {}
    for (version, archive, region, table, _), records in members.items():
        if (version, archive) == (full, "full") and region in (0, sample_region):
            schema.setdefault(table, set()).update(a for r in records.values() for a in r)
    stored = Counter()
    regions = {k[2] for k in members if k[:2] == (full, "full")}
    for region in regions:
        tables = {}
        for version, archive in [(full, "full"), *((v, "delta") for v in deltas)]:
            shipped = {}
            for (v, a, g, table, _), records in members.items():
                if (v, a, g) == (version, archive, region) and schema.get(table):
                    shipped.setdefault(table, []).extend({k: x for k, x in r.items() if k in schema[table]} for r in records.values() if r)
            for table, rows in shipped.items():
                key = "OBJECTID" if table == "reestr_objects" else "ID"
                new = {r.get(key) for r in rows}
                old = [] if region == 0 else [r for r in tables.get(table, []) if r.get(key) not in new]
                tables[table] = old + rows
        for table, rows in tables.items():
            for r in rows:
                stored[table, region, tuple(sorted(_text(k, v) for k, v in r.items() if _text(k, v)[1] is not None))] += 1
    return stored


def _text(attribute, value):
    name = {"desc": "description"}.get(attribute.lower(), attribute.lower())
    for sign, escaped in (('"', "&quot;"), ("<", "&lt;"), (">", "&gt;"), ("&", "&amp;")):
        value = value.replace(escaped, sign)
    if "guid" in name:
        return name, value.lower()
    if name.startswith("isa") and value:
        return name, {"1": "true", "0": "false"}.get(value, value.lower())
    is_text = "date" not in name and ("name" in name or not re.search("id|level|type", name)) and not name.startswith("isa")
    return name, value if value or is_text else None


def _records(frame):
    return Counter((r.table, r.region, tuple(sorted(r["values"].items()))) for r in frame.collect())


def _release(fetched, version, delta=None, full=None):
    return dt.datetime(2024, 1, fetched), version, "2024.01.01", "", "d", "f", delta, full


def _member(version, archive, member, *elements):
    body = ["<ROOT>", *elements, "</ROOT>"]
    return [(version, archive, member, i + 1, line, dt.datetime(2024, 1, 1)) for i, line in enumerate(body)]


def test_only_repeated_members_lose_lines(spark):
    once, twice = _member(1, "full", "1/AS_A_1.XML", '<A ID="1" />'), _member(1, "full", "2/AS_A_1.XML", '<A ID="1" />')
    lines = spark.createDataFrame(once + twice + twice[:2], LINES)
    assert distinct_lines(lines).count() == 6 and archive_scan(lines).count() == 2
    plan = distinct_lines(spark.createDataFrame(once, LINES))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
