"""Ready-to-run queries: each takes a session and a folder of Parquet tables.

Each function reads the registry tables from ``base`` (``<base>/<table>.parquet``)
and returns a DataFrame; jobs that persist state work on a fresh registry store
created beside the session's checkpoints, loaded from those tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import address as A
from ..operators import history
from ..operators import hierarchy as H
from ..operators import marts as M
from ..operators import records as R
from ..operators import search as Q
from ..operators import sync as S
from ..session import REGISTRY_TABLES, cut_lineage, read_tables, scratch_dir
from ..sources import archive as AR
from . import jobs

AS_OF = date(2024, 6, 1)
SAMPLE_REGION = 89
UPSERT_RELEASE = 20240621
ADDED_REGION = 93
DROPPED_REGION = 1


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return read_tables(spark, base)


# ---------------------------------------------------------------- records


def current_records(spark, base):
    t = _tables(spark, base)
    return R.current_records(t["addr_obj"], t["houses"], t["apartments"], t["units"])


def actual_records(spark, base):
    t = _tables(spark, base)
    return R.actual_records(t["addr_obj"], t["houses"], t["apartments"], t["units"])


def object_history(spark, base):
    t = _tables(spark, base)
    return R.object_history(t["addr_obj"], t["seed_catalog"])


def active_successor(spark, base):
    return R.active_successor(_tables(spark, base)["addr_obj"])


def level_route(spark, base):
    return R.level_route(_tables(spark, base)["reestr_objects"])


def house_params_pivot(spark, base):
    return R.house_params_pivot(_tables(spark, base)["houses_params"], AS_OF)


def successor_address(spark, base):
    t = _tables(spark, base)
    addr = t["addr_obj"]
    retired = addr.groupBy("objectid").agg(F.bool_or("isactive").alias("a")).where(~F.col("a")).select("objectid")
    succ = R.active_successor(addr).join(retired, "objectid", "left_semi")
    fa = A.full_address(t).select(F.col("objectid").alias("active_objectid"), "address")
    return succ.join(fa, "active_objectid", "left").select("objectid", "active_objectid", "address")


# ---------------------------------------------------------------- labels and addresses


def type_words(spark, base):
    return A.type_words(_tables(spark, base)["object_types"])


def label_places(spark, base):
    return A.label_places(_tables(spark, base))


def label_houses(spark, base):
    return A.label_houses(_tables(spark, base))


def label_units(spark, base):
    return A.label_units(_tables(spark, base))


def label_objects(spark, base):
    return A.label_objects(_tables(spark, base))


def full_address(spark, base):
    return A.full_address(_tables(spark, base))


def full_address_styles(spark, base):
    return A.full_address_styles(_tables(spark, base))


def address_formats(spark, base):
    return A.address_formats(_tables(spark, base))


def address_format_styles(spark, base):
    return A.address_format_styles(_tables(spark, base))


def address_history(spark, base):
    return history.address_history(_tables(spark, base))


def lineage(spark, base):
    t = _tables(spark, base)
    return H.lineage(t["reestr_objects"], t["adm_hierarchy"])


def search_document(spark, base):
    return Q.search_document(_tables(spark, base))


def address_search(spark, base):
    t = _tables(spark, base)
    return Q.address_search(Q.search_document(t), Q.building_queries(t), 10)


def address_lookup(spark, base):
    t = _tables(spark, base)
    chained = cut_lineage(A.labelled_chains(t))
    abbreviated = A.full_address(t, chained)
    styles = A.full_address_styles(t, chained)
    every_style = abbreviated.unionByName(styles.select("objectid", "address"))
    # Each valid building's address typed in full words, resolved against every style.
    buildings = H.valid_objects(t["reestr_objects"], t["adm_hierarchy"]).where(F.col("levelid") == 10).select("objectid")
    typed = styles.where(F.col("abbr") == F.lit(False)).join(buildings, "objectid", "left_semi")
    queries = typed.select(F.col("objectid").alias("query_id"), F.col("address").alias("text"))
    return A.address_lookup(every_style, queries).distinct()


def house_address_export(spark, base):
    t = _tables(spark, base)
    valid = H.valid_objects(t["reestr_objects"], t["adm_hierarchy"]).where(F.col("levelid") == 10).select("objectid")
    guid = t["reestr_objects"].select("objectid", "objectguid").dropDuplicates(["objectid"])
    params = R.house_params_pivot(t["houses_params"], AS_OF).select("objectid", "postindex", "cadastrnum")
    out = valid.join(guid, "objectid").join(A.full_address(t), "objectid", "left").join(params, "objectid", "left")
    return out.select("objectid", "objectguid", "address", "postindex", "cadastrnum")


# ---------------------------------------------------------------- hierarchy


def descendants(spark, base):
    t = _tables(spark, base)
    return H.descendants(t["reestr_objects"], t["adm_hierarchy"], t["seed_catalog"])


def ancestors(spark, base):
    t = _tables(spark, base)
    return H.ancestors(t["reestr_objects"], t["adm_hierarchy"], t["seed_catalog"])


def has_ancestor(spark, base):
    h = _tables(spark, base)["adm_hierarchy"]
    e = h.select("objectid", "parentobjid")
    pairs = (
        e.select("objectid", F.col("parentobjid").alias("ancestor_id"))
        .unionByName(e.select(F.col("parentobjid").alias("objectid"), F.col("objectid").alias("ancestor_id")))
        .unionByName(e.select("objectid", F.col("objectid").alias("ancestor_id")))
        .distinct()
    )
    return H.has_ancestor(h, pairs)


def catalog_descendants(spark, base):
    t = _tables(spark, base)
    return H.catalog_descendants(t["seed_catalog"], t["reestr_objects"], t["adm_hierarchy"])


def catalog_ancestors(spark, base):
    t = _tables(spark, base)
    return H.catalog_ancestors(t["seed_catalog"], t["reestr_objects"], t["adm_hierarchy"])


def hierarchy_integrity(spark, base):
    t = _tables(spark, base)
    return H.hierarchy_integrity(t["reestr_objects"], t["adm_hierarchy"])


def path_mismatch(spark, base):
    t = _tables(spark, base)
    return H.path_mismatch(t["reestr_objects"], t["adm_hierarchy"])


def descendant_counts(spark, base):
    t = _tables(spark, base)
    return H.descendant_counts(t["reestr_objects"], t["adm_hierarchy"])


def houses_under_territory(spark, base):
    t = _tables(spark, base)
    members = H.territory_members(t["seed_catalog"], t["reestr_objects"], t["adm_hierarchy"])
    houses = t["reestr_objects"].where(F.col("levelid") == 10).select("objectid").distinct()
    return members.join(houses, "objectid", "left_semi").join(A.full_address(t), "objectid", "left").select("seed", "objectid", "address")


def subtree_by_name(spark, base):
    """Everything below each place name, with its full address."""
    t = _tables(spark, base)
    names = t["addr_obj"].where(F.col("name").isNotNull()).select("name").distinct()
    reached = H.subtree_by_name(t["addr_obj"], t["adm_hierarchy"], names)
    return reached.join(A.full_address(t), "objectid", "left").select("name", "objectid", "address")


def catalog_audit(spark, base):
    t = _tables(spark, base)
    successors = R.active_successor(t["addr_obj"])
    return H.catalog_audit(t["seed_catalog"], t["reestr_objects"], t["adm_hierarchy"], successors)


CITY_LEVEL = 5
APARTMENT_BUILDING_PARAM = 19


def subtree_with_param(spark, base):
    t = _tables(spark, base)
    names = t["addr_obj"].where((F.col("level") == CITY_LEVEL) & F.col("name").isNotNull()).select("name").distinct()
    reached = H.subtree_by_name(t["addr_obj"], t["adm_hierarchy"], names)
    houses = t["houses"].select("objectid").distinct()
    flagged = t["houses_params"].where(F.col("typeid") == APARTMENT_BUILDING_PARAM).select("objectid").distinct()
    hits = reached.join(houses, "objectid", "left_semi").join(flagged, "objectid", "left_semi").distinct()
    return hits.join(A.full_address(t), "objectid", "left").select("name", "objectid", "address")


# ---------------------------------------------------------------- marts


def _marts(spark, base):
    t = _tables(spark, base)
    objects, entity, _ = jobs.build_marts(t)
    return t, objects, entity


def mart_objects(spark, base):
    t = _tables(spark, base)
    return M.mart_objects(t)


def mart_places(spark, base):
    return _marts(spark, base)[2]["mart_places"]


def mart_houses(spark, base):
    return _marts(spark, base)[2]["mart_houses"]


def mart_steads(spark, base):
    return _marts(spark, base)[2]["mart_steads"]


def mart_apartments(spark, base):
    return _marts(spark, base)[2]["mart_apartments"]


def mart_rooms(spark, base):
    return _marts(spark, base)[2]["mart_rooms"]


def mart_carplaces(spark, base):
    return _marts(spark, base)[2]["mart_carplaces"]


def mart_key_violations(spark, base):
    t = _tables(spark, base)
    objects, entity, violations = jobs.build_marts(t)
    return violations


# ---------------------------------------------------------------- archives and sync


def archive_members(spark, base):
    return AR.archive_members(_tables(spark, base)["archive_lines"])


def archive_scan(spark, base):
    return AR.archive_scan(_tables(spark, base)["archive_lines"])


def archive_to_lines(spark, base):
    lines = AR.archive_to_lines_frame(_tables(spark, base)["archive_lines"])
    out = scratch_dir(spark, "archive-lines")
    AR.write_lines(lines, out)
    return AR.read_lines(spark, out).select("region", "table", "version_id", "archive", "member", "line_no", "line")


def xml_records(spark, base):
    return AR.numbered_records(_tables(spark, base)["archive_lines"])


def release_manifest(spark, base):
    return S.release_manifest(_tables(spark, base)["releases"])


def pending_changes(spark, base):
    t = _tables(spark, base)
    return S.pending_changes(S.release_manifest(t["releases"]), t["sync_state"])


def sync_status(spark, base):
    t = _tables(spark, base)
    return S.sync_status(t["releases"], t["sync_state"])


def release_gaps(spark, base):
    t = _tables(spark, base)
    return S.release_gaps(S.release_manifest(t["releases"]), t["sync_state"])


def conform_houses(spark, base):
    t = _tables(spark, base)
    return S.conform_houses(AR.archive_scan(t["archive_lines"]), t["houses"])


def schema_discover(spark, base):
    t = _tables(spark, base)
    version = S.newest_full_version(S.release_manifest(t["releases"]))
    return S.schema_discover(AR.archive_scan(t["archive_lines"]), version)


def load_audit(spark, base):
    t = _tables(spark, base)
    return jobs.load_audit(t["archive_lines"], t["releases"])


def value_validation(spark, base):
    t = _tables(spark, base)
    scan = AR.archive_scan(t["archive_lines"])
    schema = S.schema_discover(scan, S.newest_full_version(S.release_manifest(t["releases"])))
    return S.value_validation(scan, schema)


def applied_release_audit(spark, base):
    """Counts of lost and stale keys by table and region; the keys themselves are written as a table."""
    t = _tables(spark, base)
    compared = cut_lineage(S.compare_applied({n: t[n] for n in REGISTRY_TABLES}, AR.archive_scan(t["archive_lines"]), t["sync_state"]))
    compared.where("problem is not null").write.parquet(scratch_dir(spark, "applied-release-problems"))
    return S.audit_summary(compared)


def duplicate_delta_keys(spark, base):
    return S.duplicate_delta_keys(AR.archive_scan(_tables(spark, base)["archive_lines"]))


def delta_upsert(spark, base):
    t = _tables(spark, base)
    scan = AR.archive_scan(t["archive_lines"]).where((F.col("archive") == "delta") & (F.col("version_id") == UPSERT_RELEASE))
    delta = S.conform_houses(scan, t["houses"]).drop("version_id")
    return S.delta_upsert(t["houses"], delta, ["id"])


def sql_functions(spark, base):
    from ..functions.sql_functions import register_sql_functions

    t = _tables(spark, base)
    register_sql_functions(spark, t)
    return spark.sql("SELECT objectid, registry_address(objectid) AS address FROM registry_objects")


# Flagship: every house under each active seed territory with its full address.
flagship = houses_under_territory
