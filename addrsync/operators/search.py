"""Weighted search documents and address search.

A document is the object's own tokens followed by its ancestors' tokens, leaf
first, each weighted by the level it comes from. The walk down the hierarchy
carries each node's own tokens, so documents are built without recursion.

Search looks documents up by pairs of tokens. A single token (a street name that
many towns share) would multiply every query by every document below such a street,
so each query takes the documents that hold both of its *rarest* tokens, then checks
the remaining tokens against those candidates; no candidate is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import tokens, weight_of_level, weight_score
from .address import bounded_broadcast, label_objects
from .hierarchy import chains, chosen_edges, valid_objects
from .records import latest_active, latest_row

PLACE_LEVELS = (1, 2, 3, 4, 5, 6, 7, 8)
TEXT_REQUIRED_LEVELS = PLACE_LEVELS + (9,)


def own_tokens(tables) -> DataFrame:
    """``objectid, parentobjid, levelid, toks, weight`` for valid objects; ``toks`` is NULL if the own part is."""
    valid = valid_objects(tables["reestr_objects"], tables["adm_hierarchy"])
    places = latest_active(tables["addr_obj"], ["name"]).select("objectid", F.lit(True).alias("_row"), F.col("name").alias("t1"))
    houses = latest_active(tables["houses"], ["housenum", "addnum1", "addnum2"]).select(
        "objectid", F.lit(True).alias("_row"), F.col("housenum").alias("t1"), F.col("addnum1").alias("t2"), F.col("addnum2").alias("t3")
    )
    # One aggregation over the stacked unit table serves all three unit kinds.
    unit_rows = latest_row(tables["units"].where(F.col("isactive")), ["kind", "objectid"], ["number"])
    by_level = {
        9: unit_rows.where(F.col("kind") == "steads").drop("kind"),
        11: latest_active(tables["apartments"], ["number"]),
        12: unit_rows.where(F.col("kind") == "rooms").drop("kind"),
        17: unit_rows.where(F.col("kind") == "carplaces").drop("kind"),
    }
    parts = [valid.where(F.col("levelid").isin(*PLACE_LEVELS)).join(places, "objectid", "left").withColumn("t2", F.lit(None).cast("string")).withColumn("t3", F.lit(None).cast("string"))]
    parts.append(valid.where(F.col("levelid") == 10).join(houses, "objectid", "left"))
    for lv, rows in by_level.items():
        r = rows.select("objectid", F.lit(True).alias("_row"), F.col("number").alias("t1"))
        parts.append(
            valid.where(F.col("levelid") == lv).join(r, "objectid", "left").withColumn("t2", F.lit(None).cast("string")).withColumn("t3", F.lit(None).cast("string"))
        )
    known = list(PLACE_LEVELS) + [9, 10, 11, 12, 17]
    others = valid.where(~F.col("levelid").isin(*known)).select(
        *valid.columns, F.lit(True).alias("_row"), *[F.lit(None).cast("string").alias(c) for c in ("t1", "t2", "t3")]
    )
    parts.append(others)
    allp = parts[0].select(*valid.columns, "_row", "t1", "t2", "t3")
    for p in parts[1:]:
        allp = allp.unionByName(p.select(*valid.columns, "_row", "t1", "t2", "t3"))
    text_levels = F.col("levelid").isin(*TEXT_REQUIRED_LEVELS)
    null_own = F.col("_row").isNull() | (text_levels & F.col("t1").isNull())
    own = F.when(~F.col("levelid").isin(*known), F.array().cast("array<string>")).otherwise(
        F.flatten(F.array(*[F.coalesce(tokens(F.col(c)), F.array().cast("array<string>")) for c in ("t1", "t2", "t3")]))
    )
    toks = F.when(~null_own, own)
    return allp.select("objectid", "parentobjid", "levelid", toks.alias("toks"), weight_of_level(F.col("levelid")).alias("weight"))


def search_document(tables) -> DataFrame:
    """Weighted tokens of every valid object: ``objectid, pos, token, weight``.

    A node whose own part is NULL ends the walk: its descendants keep their own
    tokens and those below it, and lose it and everything above.
    """
    nodes = own_tokens(tables)
    ch = chains(nodes, ["toks", "weight"])
    # Leaf first, up to the first node without an own part; then flatten (token, weight) pairs.
    # Such nodes are walked too, so that their neighbours on a cycle are not taken for roots.
    leaf_first = F.reverse("chain")
    nameless = F.array_position(F.transform(leaf_first, lambda n: n["toks"].isNull()), True)
    named = F.when(nameless > 0, F.slice(leaf_first, F.lit(1), F.greatest(nameless - 1, F.lit(0)).cast("int"))).otherwise(leaf_first)
    pairs = F.flatten(
        F.transform(named, lambda n: F.transform(n["toks"], lambda t: F.struct(t.alias("token"), n["weight"].alias("weight"))))
    )
    return ch.select("objectid", F.posexplode(pairs).alias("pos", "tw")).select(
        "objectid", (F.col("pos") + 1).cast("int").alias("pos"), F.col("tw.token").alias("token"), F.col("tw.weight").alias("weight")
    )


def token_scores(documents: DataFrame) -> DataFrame:
    """``objectid, scores``: the best weight each document gives each of its tokens, as a map with its tokens in order."""
    rows = documents.where(F.col("token").isNotNull()).select("objectid", "token", weight_score(F.col("weight")).alias("score")).repartition("objectid")
    best = rows.groupBy("objectid", "token").agg(F.max("score").alias("score"))
    return best.groupBy("objectid").agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("token", "score")))).alias("scores"))


def token_pairs(toks: Column) -> Column:
    """A hash for every pair of tokens in an ordered list without repeats; each token also pairs with itself."""
    return F.flatten(F.transform(toks, lambda x, i: F.transform(F.slice(toks, i + 1, F.size(toks)), lambda y: F.xxhash64(x, y))))


def pair_candidates(held: DataFrame, sets: DataFrame) -> DataFrame:
    """``set_id, objectid``: documents of ``token_scores`` that hold the two rarest tokens of each set (``set_id, tset``)."""
    from ..session import cut_lineage

    df = held.select(F.explode(F.map_keys("scores")).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    known = sets.select("set_id", F.explode("tset").alias("token")).join(df, "token", "left")
    by_df = known.groupBy("set_id").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("df", F.lit(0)).alias("df"), "token"))).alias("t"))
    rarest = F.array_sort(F.slice(F.col("t.token"), 1, 2))
    keys = by_df.select("set_id", F.xxhash64(F.element_at(rarest, 1), F.element_at(rarest, -1)).alias("pair"))
    pairs = held.select("objectid", F.explode(token_pairs(F.map_keys("scores"))).alias("pair"))
    return pairs.join(bounded_broadcast(cut_lineage(keys)), "pair").select("set_id", "objectid")


def address_search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` documents holding every query token, by summed best weights.

    ``queries``: ``query_id, text``. Returns ``query_id, rank, objectid, score``;
    ties break by ascending objectid.

    The ranking depends only on a query's set of distinct tokens, so each distinct
    set is ranked once and the result is shared by every query with that set.
    """
    from ..session import cut_lineage

    qt = queries.select("query_id", F.array_sort(F.array_distinct(tokens(F.col("text")))).alias("tset")).where(F.size("tset") > 0)
    # Ids are assigned once and materialized, so they stay stable for every join below.
    qt = cut_lineage(qt)
    sets = cut_lineage(qt.select("tset").distinct().withColumn("set_id", F.monotonically_increasing_id()))
    held = cut_lineage(token_scores(documents))
    cand = pair_candidates(held, sets)
    # Every token of the set is looked up in the candidate; one that is missing makes the sum NULL.
    total = F.aggregate("tset", F.lit(0).cast("bigint"), lambda s, t: s + F.col("scores")[t])
    scored = cand.join(held, "objectid").join(bounded_broadcast(sets), "set_id").select("set_id", "objectid", total.alias("score"))
    w = Window.partitionBy("set_id").orderBy(F.col("score").desc(), F.col("objectid").asc())
    top = scored.where(F.col("score").isNotNull()).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    per_query = qt.join(sets, "tset").select("query_id", "set_id")
    return per_query.join(top, "set_id").select("query_id", F.col("rank").cast("int").alias("rank"), "objectid", "score")


def building_queries(tables) -> DataFrame:
    """One query per labelled building: its house number and its street's name."""
    labelled = label_objects(tables).where((F.col("levelid") == 10) & F.col("label").isNotNull()).select("objectid")
    house = latest_active(tables["houses"], ["housenum"])
    parent = chosen_edges(tables["adm_hierarchy"]).select("objectid", "parentobjid")
    pname = latest_active(tables["addr_obj"], ["name"]).select(F.col("objectid").alias("parentobjid"), F.col("name").alias("pname"))
    j = labelled.join(house, "objectid", "left").join(parent, "objectid", "left").join(pname, "parentobjid", "left")
    return j.select(F.col("objectid").alias("query_id"), F.concat_ws(" ", "housenum", "pname").alias("text"))
