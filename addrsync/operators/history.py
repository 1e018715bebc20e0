"""Addresses as they were: each object's full address over time.

A row is in force from its start date up to, not including, its end date. The edges and
names in force cut each object's time into pieces within which nothing of its own changes.
Walking down from the roots, a piece keeps the days that it shares with its parent's, and
takes on the parent's address. Days on which a chain leads into a cycle are never reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, cut_lineage_counted
from .address import KNOWN_LEVELS, Dictionaries, object_labels, unknown_label

ENTITY_TABLES = ("addr_obj", "houses", "apartments", "units")
LONG_AGO, FAR_AHEAD = "0001-01-01", "9999-12-31"


def _in_force(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("startdate") < F.col("enddate"))


def _during(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """Each row with the pieces of its object's time that it covers."""
    covers = (F.col("startdate") <= F.col("valid_from")) & (F.col("valid_to") <= F.col("enddate"))
    return rows.join(pieces, "objectid").where(covers)


def dated_edges(tables: dict[str, DataFrame]) -> DataFrame:
    """Pieces of each registered object's time: ``piece, objectid, levelid, parentobjid, valid_from, valid_to``.

    Days without an edge in force belong to no piece; of several edges the highest id counts.
    """
    registered = tables["reestr_objects"].groupBy("objectid").agg(F.max("levelid").alias("levelid"))
    edges = _in_force(tables["adm_hierarchy"]).select("id", "objectid", "parentobjid", "startdate", "enddate").distinct()
    dated = [_in_force(tables[name]) for name in ENTITY_TABLES] + [edges]
    turns = None
    for rows in dated:
        days = rows.select("objectid", F.explode(F.array("startdate", "enddate")).alias("valid_from")).distinct()
        turns = days if turns is None else turns.unionByName(days)
    following = F.lead("valid_from").over(Window.partitionBy("objectid").orderBy("valid_from"))
    pieces = turns.distinct().withColumn("valid_to", following).where("valid_to is not null")
    best = F.max(F.struct("id", "parentobjid")).alias("_edge")
    chosen = _during(edges, pieces).groupBy("objectid", "valid_from", "valid_to").agg(best)
    out = chosen.join(registered, "objectid").withColumn("piece", F.monotonically_increasing_id())
    # The numbers must not change when a lost task runs again, so they are written down.
    return cut_lineage(out.select("piece", "objectid", "levelid", F.col("_edge.parentobjid").alias("parentobjid"), "valid_from", "valid_to"))


def dated_labels(tables: dict[str, DataFrame], pieces: DataFrame) -> DataFrame:
    """``pieces`` with the object's own abbreviated ``label`` at the time; each piece is labelled like an object of its own."""
    then = {"reestr_objects": tables["reestr_objects"]}
    for name in ENTITY_TABLES:
        own = _during(_in_force(tables[name]), pieces.select("piece", "objectid", "valid_from", "valid_to"))
        columns = [F.col(c) for c in tables[name].columns if c not in ("objectid", "isactive")]
        then[name] = own.select(F.col("piece").alias("objectid"), F.lit(True).alias("isactive"), *columns)
    objects = pieces.select(F.col("piece").alias("objectid"), "levelid")
    labels = object_labels(then, objects, Dictionaries(tables["object_types"])).select(F.col("objectid").alias("piece"), "label_t")
    known = F.col("levelid").isin(*KNOWN_LEVELS)
    label = F.when(known, F.col("label_t")).otherwise(unknown_label("levelid", "objectid"))
    return pieces.join(labels, "piece").withColumn("label", F.nullif(label, F.lit(""))).drop("label_t", "piece")


def _roots(nodes: DataFrame) -> DataFrame:
    """The parts of each piece on whose days its parent has no place in the hierarchy."""
    spans = nodes.select(F.col("objectid").alias("_p"), F.col("valid_from").alias("_a"), F.col("valid_to").alias("_b")).distinct()
    order = Window.partitionBy("_p").orderBy("_a")
    last = F.coalesce(F.lead("_a").over(order), F.lit(FAR_AHEAD).cast("date"))
    first = F.row_number().over(order) == 1
    gaps = spans.select("_p", F.col("_b").alias("_gap_from"), last.alias("_gap_to"))
    before = spans.select("_p", F.col("_a").alias("_gap_to"), first.alias("_first")).where("_first")
    gaps = gaps.unionByName(before.select("_p", F.lit(LONG_AGO).cast("date").alias("_gap_from"), "_gap_to")).where("_gap_from < _gap_to")
    orphans = nodes.join(spans.select("_p").distinct(), F.col("parentobjid") == F.col("_p"), "left_anti")
    shared = nodes.join(gaps, (F.col("parentobjid") == F.col("_p")) & (F.col("valid_from") < F.col("_gap_to")) & (F.col("_gap_from") < F.col("valid_to")))
    shared = shared.withColumn("valid_from", F.greatest("valid_from", "_gap_from")).withColumn("valid_to", F.least("valid_to", "_gap_to"))
    return orphans.unionByName(shared.select(*nodes.columns)).select("objectid", "valid_from", "valid_to", F.col("label").alias("address"))


def joined_periods(periods: DataFrame) -> DataFrame:
    """``objectid, valid_from, valid_to, address`` with touching periods of one address made one."""
    order = Window.partitionBy("objectid").orderBy("valid_from")
    goes_on = (F.lag("valid_to").over(order) == F.col("valid_from")) & (F.lag("address").over(order) == F.col("address"))
    run = F.sum(F.when(goes_on, 0).otherwise(1)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    runs = periods.withColumn("_run", run).groupBy("objectid", "_run")
    out = runs.agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.first("address").alias("address"))
    return out.select("objectid", "valid_from", "valid_to", "address")


def address_history(tables: dict[str, DataFrame]) -> DataFrame:
    """Every full address each registered object has had: ``objectid, valid_from, valid_to, address``.

    ``valid_to`` is the day after the last one. Periods of one object never overlap, and
    where two touch their addresses differ. Days without an address give no row.
    """
    nodes = cut_lineage(dated_labels(tables, dated_edges(tables)))
    below = cut_lineage(
        nodes.select(F.col("objectid").alias("_child"), F.col("parentobjid").alias("objectid"), F.col("valid_from").alias("_a"), F.col("valid_to").alias("_b"), "label")
    )
    frontier = cut_lineage(_roots(nodes))
    levels = [frontier]
    while True:
        step = below.join(frontier, "objectid").where((F.col("_a") < F.col("valid_to")) & (F.col("valid_from") < F.col("_b")))
        step = step.select(
            F.col("_child").alias("objectid"),
            F.greatest("valid_from", "_a").alias("valid_from"),
            F.least("valid_to", "_b").alias("valid_to"),
            F.nullif(F.concat_ws(", ", "address", "label"), F.lit("")).alias("address"),
        )
        frontier, n = cut_lineage_counted(step)
        if n == 0:
            break
        levels.append(frontier)
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return joined_periods(out.where("address is not null"))
