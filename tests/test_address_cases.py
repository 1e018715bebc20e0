"""Addresses, formats, word styles and search tokens on a hand-built chain."""

from pyspark.sql import functions as F

from addrsync.operators import address as A
from addrsync.operators import hierarchy as H
from addrsync.operators import marts as M
from addrsync.operators import search as Q

from registry_fixture import build

EXPECTED_50 = {
    1: "Северная обл., г. Озёрный, пр-кт Мира, д. 7 к. 2, кв. 15",
    2: "г. Озёрный, пр-кт Мира, д. 7 к. 2, кв. 15",
    3: "пр-кт Мира, д. 7 к. 2, кв. 15",
    4: "Северная обл., г. Озёрный",
    5: "Северная обл.",
    6: "г. Озёрный",
    7: "пр-кт Мира",
    8: "д. 7 к. 2, кв. 15",
    9: "кв. 15",
}


def test_nine_formats(spark):
    t = build(spark)
    got = {r.fmt: r.address for r in A.address_formats(t).where("objectid = 50").collect()}
    assert got == EXPECTED_50
    # A city has no levels of format 8, so it has no row there.
    assert A.address_formats(t).where("objectid = 20 AND fmt = 8").count() == 0


def test_word_styles(spark):
    t = build(spark)
    got = {r.abbr: r.address for r in A.full_address_styles(t).where("objectid = 50").collect()}
    assert got[False] == "Северная область, город Озёрный, проспект Мира, дом 7 корпус 2, квартира 15"
    assert got[None] == "Северная, Озёрный, Мира, 7 2, 15"


def test_inactive_ancestor_shortens_address_and_prunes_territory(spark):
    t = build(spark, inactive_registry={30})
    addr = {r.objectid: r.address for r in A.full_address(t).collect()}
    assert addr[50] == "д. 7 к. 2, кв. 15"
    assert addr[30] is None
    seeds = spark.createDataFrame([(20,)], "objectid bigint")
    below = {r.objectid for r in H.descendants(t["reestr_objects"], t["adm_hierarchy"], seeds).collect()}
    assert below == {20, 30, 40, 50}
    territory = {r.objectid for r in H.catalog_descendants(t["seed_catalog"], t["reestr_objects"], t["adm_hierarchy"]).collect()}
    assert territory == {20}


def test_missing_place_row_skips_label_and_cuts_tokens(spark):
    t = build(spark, no_place_row={30})
    addr = {r.objectid: r.address for r in A.full_address(t).collect()}
    assert addr[50] == "Северная обл., г. Озёрный, д. 7 к. 2, кв. 15"
    toks = [r.token for r in Q.search_document(t).where("objectid = 50").orderBy("pos").collect()]
    assert toks == ["15", "7", "2"]


def test_search_tokens_leaf_first(spark):
    t = build(spark)
    rows = Q.search_document(t).where("objectid = 50").orderBy("pos").collect()
    assert [(r.token, r.weight) for r in rows] == [
        ("15", "B"), ("7", "A"), ("2", "A"), ("мира", "A"), ("озёрный", "C"), ("северная", "D")
    ]


def test_two_node_cycle_ends_and_has_no_address(spark):
    t = build(spark)
    # Make 10 and 20 point at each other: the whole chain hangs below a cycle.
    edges = t["adm_hierarchy"].withColumn("parentobjid", F.when(F.col("objectid") == 10, F.lit(20)).otherwise(F.col("parentobjid")))
    t["adm_hierarchy"] = edges
    assert A.full_address(t).where("address IS NOT NULL").count() == 0
    seeds = spark.createDataFrame([(10,)], "objectid bigint")
    assert {r.objectid for r in H.descendants(t["reestr_objects"], edges, seeds).collect()} == {10, 20, 30, 40, 50}
    assert {r.objectid for r in H.ancestors(t["reestr_objects"], edges, seeds).collect()} == {10, 20}
    problems = {(r.objectid, r.problem) for r in H.hierarchy_integrity(t["reestr_objects"], edges).collect()}
    assert {o for o, p in problems if p == "cycle"} == {10, 20, 30, 40, 50}


def test_path_test_uses_non_final_components(spark):
    t = build(spark)
    pairs = spark.createDataFrame([(30, 10), (30, 20), (30, 30), (30, 1), (99, 10)], "objectid bigint, ancestor_id bigint")
    got = {(r.objectid, r.ancestor_id): r.is_ancestor for r in H.has_ancestor(t["adm_hierarchy"], pairs).collect()}
    assert got == {(30, 10): True, (30, 20): True, (30, 30): False, (30, 1): False, (99, 10): False}


def test_catalog_marts_exclude_every_catalog_entry(spark):
    # Seed 30 active, seed 20 inactive: ancestors 10 and 20 minus the catalog.
    t = build(spark, catalog=((30, True), (20, False)))
    ids = {r.objectid for r in M.mart_objects(t).collect()}
    assert ids == {10, 30, 40, 50}


def test_hot_parent_buckets_give_the_same_walks(spark):
    # A threshold of one row per parent forces every parent with two or more
    # children through the salted path; results must not change.
    t = build(spark, extra_edges=[(50, 30)])
    nodes = H.valid_objects(t["reestr_objects"], t["adm_hierarchy"])
    plain = sorted((r.objectid, tuple(x.objectid for x in r.chain)) for r in H.chains(nodes, ["objectid"]).collect())
    salted = sorted((r.objectid, tuple(x.objectid for x in r.chain)) for r in H.chains(nodes, ["objectid"], hot_rows=1).collect())
    assert plain == salted
    steps = H.active_edges(t["adm_hierarchy"]).select(F.col("parentobjid").alias("src"), F.col("objectid").alias("dst"))
    seeds = spark.createDataFrame([(10, 10), (30, 30)], "seed bigint, objectid bigint")
    a = sorted(tuple(r) for r in H.closure(seeds, steps).collect())
    b = sorted(tuple(r) for r in H.closure(seeds, steps, hot_rows=1).collect())
    assert a == b and (30, 50) in a


def test_address_lookup_normalizes_text(spark):
    t = build(spark)
    # Made-up user input: odd case, spacing, е for ё, a space before a comma.
    queries = spark.createDataFrame(
        [(1, "  СЕВЕРНАЯ обл. ,  г. Озерный, пр-кт Мира, д. 7 к. 2, кв. 15"), (2, "Северная обл."), (3, "Южная обл."), (4, None)],
        "query_id bigint, text string",
    )
    got = sorted((r.query_id, r.objectid) for r in A.address_lookup(A.full_address(t), queries).collect())
    assert got == [(1, 50), (2, 10)]


def test_registered_lookup_finds_each_building_itself(spark, small_dir):
    from addrsync.plans import queries

    rows = queries.address_lookup(spark, small_dir).collect()
    found = {(r.query_id, r.objectid) for r in rows}
    assert rows and all((q, q) in found for q, _ in found)


def test_search_takes_only_documents_with_both_rare_tokens(spark):
    # Made up: one street name in 30 towns, each with houses 1 to 20.
    rows = [(town * 100 + house, token, weight) for town in range(30) for house in range(1, 21) for token, weight in ((str(house), "A"), ("мира", "B"), (f"город{town}", "C"))]
    docs = spark.createDataFrame(rows, "objectid long, token string, weight string")
    sets = spark.createDataFrame([(h, [str(h), "мира"]) for h in range(1, 21)], "set_id long, tset array<string>")
    assert Q.pair_candidates(Q.token_scores(docs), sets).count() == 30 * 20
    queries = spark.createDataFrame([(1, "7 Мира"), (2, "7, город3 мира"), (3, "город3"), (4, "7 нет"), (5, None)], "query_id long, text string")
    found = {(r.query_id, r["rank"]): (r.objectid, r.score) for r in Q.address_search(docs, queries, 2).collect()}
    assert found == {(1, 1): (7, 14), (1, 2): (107, 14), (2, 1): (307, 16), (3, 1): (301, 2), (3, 2): (302, 2)}


def test_full_address_takes_only_its_own_labels_down(spark, monkeypatch):
    carried = []
    monkeypatch.setattr(A, "chains", lambda nodes, payload: carried.append(payload) or H.chains(nodes, payload))
    addresses = {r.objectid: r.address for r in A.full_address(build(spark)).collect()}
    assert carried == [["label_t"]] and addresses[50] == EXPECTED_50[1]


def test_marts_take_only_their_own_labels_down(spark, monkeypatch):
    carried = []
    monkeypatch.setattr(A, "chains", lambda nodes, payload: carried.append(payload) or H.chains(nodes, payload))
    assert M.mart_objects(build(spark)).where("objectid = 50").first().full_address == EXPECTED_50[1]
    assert carried == [["label_t"]]


def test_valid_objects_are_worked_out_once_for_all_labels(spark, monkeypatch):
    plans, label = [], A.object_labels
    monkeypatch.setattr(A, "object_labels", lambda t, objects: plans.append(objects._jdf.queryExecution().toString()) or label(t, objects))
    assert A.valid_labels(build(spark)).where("objectid = 50").first().label_t == "кв. 15"
    assert len(plans) == 1 and "Aggregate" not in plans[0]
