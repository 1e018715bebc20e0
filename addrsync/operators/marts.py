"""Territory marts: the object mart and six entity marts for a seed catalog.

The object mart holds every object in or above the active seed territories with
its kind, parent and full address; the entity marts add each kind's current row
values. Unique keys are checked before anything is published.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .address import Dictionaries, full_address
from .hierarchy import catalog_ancestors, catalog_descendants, chosen_edges
from .records import DEFAULT_AS_OF, house_params_pivot, latest_active, level_table_expr

MART_COLUMNS = ["objectid", "objectguid", "levelid", "object_table", "parentobjectid_adm", "full_address"]
MART_SCHEMA = "objectid bigint, objectguid string, levelid bigint, object_table string, parentobjectid_adm bigint, full_address string"
NUMBERED_MARTS = {
    "mart_steads": ("steads", "steads"),
    "mart_apartments": ("apartments", "apartments"),
    "mart_rooms": ("rooms", "rooms"),
    "mart_carplaces": ("carplaces", "carplaces"),
}
"""mart -> (object_table value, entity rows)."""
MART_HOUSE_PARAMS = ((19, "apartmentbuilding"), (8, "cadastrnum"), (5, "postindex"))


def mart_objects(tables: dict[str, DataFrame], addresses: DataFrame | None = None) -> DataFrame:
    """Every object in or above the active seed territories, with kind, parent and address."""
    r, h, cat = tables["reestr_objects"], tables["adm_hierarchy"], tables["seed_catalog"]
    ids = catalog_descendants(cat, r, h).unionByName(catalog_ancestors(cat, r, h)).distinct()
    addresses = addresses if addresses is not None else full_address(tables)
    reg = r.select("objectid", "objectguid", "levelid").dropDuplicates(["objectid"])
    parent = chosen_edges(h).select("objectid", F.col("parentobjid").alias("parentobjectid_adm"))
    out = ids.join(reg, "objectid").join(parent, "objectid", "left").join(
        addresses.select("objectid", F.col("address").alias("full_address")), "objectid", "left"
    )
    return out.select(
        "objectid", "objectguid", "levelid", level_table_expr(F.col("levelid")).alias("object_table"), "parentobjectid_adm", "full_address"
    )


def _entity_rows(tables, kind: str) -> DataFrame:
    if kind in ("steads", "rooms", "carplaces"):
        return tables["units"].where(F.col("kind") == kind)
    return tables[kind]


def mart_places(tables, objects: DataFrame) -> DataFrame:
    rows = latest_active(tables["addr_obj"], ["name"])
    return objects.where(F.col("object_table") == "addresses").join(rows, "objectid").select(*MART_COLUMNS, "name")


def mart_numbered(tables, objects: DataFrame, mart: str) -> DataFrame:
    table_value, kind = NUMBERED_MARTS[mart]
    rows = latest_active(_entity_rows(tables, kind), ["number"])
    return objects.where(F.col("object_table") == table_value).join(rows, "objectid").select(*MART_COLUMNS, "number")


def mart_houses(tables, objects: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    rows = latest_active(tables["houses"], ["housenum", "addnum1", "addnum2", "housetype"])
    params = house_params_pivot(tables["houses_params"], as_of, MART_HOUSE_PARAMS)
    types = Dictionaries(tables["object_types"]).by_id("house_types", "ht")
    j = objects.where(F.col("object_table") == "houses").join(rows, "objectid").join(params, "objectid", "left")
    j = j.join(types, F.col("housetype") == F.col("ht_id"), "left")
    return j.select(
        *MART_COLUMNS,
        "housenum",
        "addnum1",
        "addnum2",
        "apartmentbuilding",
        "cadastrnum",
        "postindex",
        F.lower(F.col("ht_name")).alias("housetype"),
    )


def entity_marts(tables, objects: DataFrame) -> dict[str, DataFrame]:
    """The six marts derived from the object mart."""
    out = {"mart_places": mart_places(tables, objects), "mart_houses": mart_houses(tables, objects)}
    for m in NUMBERED_MARTS:
        out[m] = mart_numbered(tables, objects, m)
    return out


def key_violations(relations: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Keys repeated within a relation: ``relation, key_column, key_value, n``.

    ``relations`` maps a relation name to ``(frame, key_columns)``. NULL keys are not checked.
    """
    parts = []
    for name, (df, cols) in relations.items():
        for c in cols:
            g = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            parts.append(
                g.select(F.lit(name).alias("relation"), F.lit(c).alias("key_column"), F.col(c).cast("string").alias("key_value"), "n")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def mart_key_violations(tables, objects: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    rel = {"seed_catalog": (tables["seed_catalog"], ["objectid"]), "mart_objects": (objects, ["objectid", "objectguid"])}
    for name, df in marts.items():
        rel[name] = (df, ["objectid"])
    return key_violations(rel)
