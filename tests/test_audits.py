"""Audits of the catalog and of applied releases, and the lookup by place name, against plain walks."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from addrsync.operators import address as A
from addrsync.operators.search import search_document
from addrsync.operators.sync import audit_summary, compare_applied
from addrsync.plans import queries
from addrsync.session import read_tables
from addrsync.sources.archive import archive_scan

from registry_fixture import build


def _below(start, children):
    reached, todo = set(), list(start)
    while todo:
        for child in children[todo.pop()]:
            if child not in reached:
                reached.add(child)
                todo.append(child)
    return reached


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalog_audit_equals_a_walk_from_each_entry(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    t = read_tables(spark, base)
    alive = defaultdict(bool)
    for r in t["reestr_objects"].select("objectid", "isactive").collect():
        alive[r.objectid] |= bool(r.isactive)
    edges = t["adm_hierarchy"].where("isactive").select("objectid", "parentobjid").collect()
    children = defaultdict(set)
    for r in edges:
        if alive[r.objectid]:
            children[r.parentobjid].add(r.objectid)
    edged = {r.objectid for r in edges}
    known = {r.objectid for r in t["reestr_objects"].select("objectid").collect()}
    entries = t["seed_catalog"].collect()
    status = {
        e.objectid: "unknown" if e.objectid not in known else "retired" if not alive[e.objectid] else "usable" if e.objectid in edged else "detached" for e in entries
    }
    under = {e.objectid: _below([e.objectid], children) | {e.objectid} for e in entries if status[e.objectid] == "usable"}
    inside = {o for e in entries if e.is_active for o in under.get(e.objectid, set()) - {e.objectid}}
    want = sorted((e.objectid, e.is_active, status[e.objectid], len(under.get(e.objectid, ())), e.objectid in inside) for e in entries)
    found = queries.catalog_audit(spark, base).select("objectid", "is_active", "status", "n_objects", "nested")
    assert sorted(map(tuple, found.collect())) == want


def test_everything_below_a_name(spark, small_dir):
    t = read_tables(spark, small_dir)
    active, every, roots = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in t["adm_hierarchy"].collect():
        every[r.parentobjid].add(r.objectid)
        if r.isactive:
            active[r.parentobjid].add(r.objectid)
    for r in t["addr_obj"].where("name is not null").collect():
        roots[r.name].add(r.objectid)
    want = set()
    for name, objects in roots.items():
        first = set().union(*(active[o] for o in objects))
        want |= {(name, o) for o in first | _below(first, every)}
    rows = queries.subtree_by_name(spark, small_dir).collect()
    assert {(r.name, r.objectid) for r in rows} == want and len(rows) == len(want)


def test_every_format_in_every_style(spark, small_dir):
    t = read_tables(spark, small_dir)
    found = A.address_format_styles(t).collect()
    short = {(r.objectid, r.fmt, r.address) for r in found if r.abbr}
    assert short == {tuple(r) for r in A.address_formats(t).collect()}
    others = {(r.objectid, r.abbr, r.address) for r in found if r.fmt == 1 and not r.abbr}
    assert others == {tuple(r) for r in A.full_address_styles(t).where("address is not null").collect()}


LINES = "version_id bigint, archive string, member string, line_no bigint, line string, landed_at timestamp"


def test_audit_finds_a_lost_and_a_stale_key(spark):
    houses = [(1, "7"), (1, "7"), (3, "old"), (4, "kept"), (5, None)]
    tables = build(spark)
    row = tables["houses"].drop("id", "housenum").limit(1)
    number = spark.createDataFrame(houses, "id bigint, housenum string")
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in row.schema.fields if f.name != "region"]
    tables["houses"] = number.select(*blank, "id", "housenum", F.lit(61).alias("region")).select(*tables["houses"].columns)
    records = [(1, 61, {1: "6", 2: "lost", 3: "old"}), (2, 61, {1: "7", 3: "new", 5: None}), (3, 61, {4: "not applied"}), (1, 62, {9: "never loaded"})]
    lines = []
    for version, region, numbers in records:
        member = f"{region}/AS_HOUSES_{version}_a.XML"
        for k, (key, value) in enumerate(numbers.items()):
            text = "" if value is None else f' HOUSENUM="{value}"'
            lines.append((version, "delta", member, k + 1, f'<HOUSE ID="{key}"{text} />', dt.datetime(2024, 1, 1)))
    state = spark.createDataFrame([(61, 2), (62, None), (0, 2)], "region int, version_sync bigint")
    typed = {n: tables[n] for n in ("reestr_objects", "adm_hierarchy", "addr_obj", "houses", "apartments", "units", "houses_params")}
    compared = compare_applied(typed, archive_scan(spark.createDataFrame(lines, LINES)), state)
    assert {(r.key, r.problem) for r in compared.collect()} == {(1, None), (2, "missing"), (3, "different"), (5, None)}
    assert [tuple(r) for r in audit_summary(compared).collect()] == [("houses", 61, 4, 1, 1)]


def test_no_tokens_on_or_below_a_cycle_with_a_nameless_place(spark):
    tables = build(spark, no_place_row=(20,))
    edges = tables["adm_hierarchy"]
    tables["adm_hierarchy"] = edges.where("objectid <> 20").unionByName(edges.where("objectid = 20").withColumn("parentobjid", F.lit(30)))
    assert {r.objectid for r in search_document(tables).select("objectid").distinct().collect()} == {10}
