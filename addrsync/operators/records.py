"""Filters and projections on versioned registry records.

Every entity table keeps several versions per object. ``isactive`` marks the row
to use for new references; ``isactual`` also marks the last version of a retired
object. Where one row per object is needed, the highest ``id`` wins; this is a
``max(struct(id, ...))`` per object, which Spark pre-aggregates map-side, so an
object with very many versions never lands whole in one task.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENTITY_NUMBER_COLUMN = {"addr_obj": "name", "houses": "housenum", "apartments": "number", "units": "number"}
UNIT_KINDS = ("rooms", "steads", "carplaces")

# Where each registry level lives: the mart / entity kind name.
LEVEL_TABLES = (
    (tuple(range(1, 9)), "addresses"),
    ((9,), "steads"),
    ((10,), "houses"),
    ((11,), "apartments"),
    ((12,), "rooms"),
    ((17,), "carplaces"),
)

# House parameter type ids and the column each becomes.
HOUSE_PARAM_COLUMNS = ((5, "postindex"), (6, "okato"), (7, "oktmo"), (8, "cadastrnum"), (19, "apartmentbuilding"))
DEFAULT_AS_OF = date(2024, 6, 1)


def level_table_expr(level):
    expr = None
    for levels, name in LEVEL_TABLES:
        cond = level.isin(*levels)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def latest_row(df: DataFrame, key, cols: list[str], order: str = "id") -> DataFrame:
    """One row per ``key`` (a column or list of columns): ``cols`` of the row with the highest ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    picked = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols])).alias("_r")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def active_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col("isactive"))


def latest_active(df: DataFrame, cols: list[str], key: str = "objectid") -> DataFrame:
    """The active row with the highest id per object."""
    return latest_row(active_rows(df), key, cols)


def _flagged(addr_obj, houses, apartments, units, flag: str) -> DataFrame:
    parts = []
    for table, df in (("addr_obj", addr_obj), ("houses", houses), ("apartments", apartments)):
        col = ENTITY_NUMBER_COLUMN[table]
        parts.append(
            df.where(F.col(flag)).select(
                F.lit(table).alias("table"), "id", "objectid", F.col(col).cast("string").alias("name_or_number")
            )
        )
    # The three unit kinds come from one scan of the stacked table.
    parts.append(
        units.where(F.col(flag) & F.col("kind").isin(*UNIT_KINDS)).select(
            F.col("kind").alias("table"), "id", "objectid", F.col("number").cast("string").alias("name_or_number")
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def current_records(addr_obj, houses, apartments, units) -> DataFrame:
    """Rows flagged active in every entity table: the rows to use for new references."""
    return _flagged(addr_obj, houses, apartments, units, "isactive")


def actual_records(addr_obj, houses, apartments, units) -> DataFrame:
    """Rows flagged actual, which include the last version of retired objects."""
    return _flagged(addr_obj, houses, apartments, units, "isactual")


def object_history(addr_obj: DataFrame, ids: DataFrame) -> DataFrame:
    """Every version of the given objects (column ``objectid`` of ``ids``), whatever its flags."""
    cols = ["id", "objectid", "name", "typename", "level", "previd", "nextid", "startdate", "enddate", "isactual", "isactive"]
    return addr_obj.join(ids.select("objectid").distinct(), "objectid", "left_semi").select(*cols).distinct()


def level_route(reestr_objects: DataFrame) -> DataFrame:
    """Map each registry object's level to the entity table and mart that hold it."""
    return reestr_objects.select("objectid", "levelid", level_table_expr(F.col("levelid")).alias("object_table"))


def active_successor(addr_obj: DataFrame) -> DataFrame:
    """The object to reference in place of each place object.

    An object with an active row maps to itself. Otherwise the walk starts at its
    row with the highest id and follows ``nextid`` to the row with that id until it
    meets an active row; a missing link or a revisited row gives NULL. The walk is a
    pointer-doubling loop over rows, so it needs log2(longest chain) joins, not one
    join per step, and cycles are caught by the bounded doubling.
    """
    rows = addr_obj.select("id", "objectid", "nextid", "isactive").dropDuplicates(["id"])
    has_active = addr_obj.groupBy("objectid").agg(F.bool_or(F.col("isactive")).alias("has_active"))
    start = latest_row(addr_obj, "objectid", ["id"]).withColumnRenamed("id", "start_id")

    # Per row: the first active row reached by following nextid from (and including) it.
    # Pointer doubling: state (id -> ptr, hit) where hit is the active objectid found so far.
    state = rows.select(
        "id",
        F.when(F.col("isactive"), F.lit(None).cast("bigint")).otherwise(
            F.when((F.col("nextid").isNull()) | (F.col("nextid") == 0), F.lit(None)).otherwise(F.col("nextid"))
        ).alias("ptr"),
        F.when(F.col("isactive"), F.col("objectid")).alias("hit"),
    )
    # A pointer to an id that names no row ends the walk.
    known = rows.select(F.col("id").alias("_k"))
    state = state.join(known, state.ptr == known._k, "left").select(
        "id", F.when(F.col("_k").isNull(), F.lit(None)).otherwise(F.col("ptr")).alias("ptr"), "hit"
    )
    from ..session import cut_lineage

    state = cut_lineage(state)
    # After k rounds a pointer has covered 2**k links; a walk without a cycle has at
    # most one link per row, so rows still unresolved past that bound are on a cycle.
    bound = max(rows.count(), 1)
    steps = 1
    while steps <= bound:
        nxt = state.select(F.col("id").alias("n_id"), F.col("ptr").alias("n_ptr"), F.col("hit").alias("n_hit"))
        state = cut_lineage(
            state.join(nxt, state.ptr == nxt.n_id, "left").select(
                "id",
                F.when(F.col("hit").isNotNull(), F.lit(None).cast("bigint"))
                .when(F.col("ptr").isNull(), F.lit(None))
                .otherwise(F.col("n_ptr"))
                .alias("ptr"),
                F.coalesce(F.col("hit"), F.col("n_hit")).alias("hit"),
            )
        )
        steps *= 2
        if state.where(F.col("ptr").isNotNull() & F.col("hit").isNull()).isEmpty():
            break
    # Rows still pointing somewhere after the doubling bound lie on a cycle: no successor.
    result = has_active.join(start, "objectid").join(state, F.col("start_id") == state.id, "left")
    return result.select(
        "objectid",
        F.when(F.col("has_active"), F.col("objectid")).otherwise(F.col("hit")).cast("bigint").alias("active_objectid"),
    )


def house_params_pivot(houses_params: DataFrame, as_of: date = DEFAULT_AS_OF, types=HOUSE_PARAM_COLUMNS) -> DataFrame:
    """One row per building with its unexpired parameters as columns.

    A row counts when its enddate is strictly after ``as_of``; the value of the
    unexpired row with the highest id wins per type. One grouped aggregation with a
    conditional ``max`` per type replaces a lookup per parameter.
    """
    type_ids = [t for t, _ in types]
    live = houses_params.where((F.col("enddate") > F.lit(as_of)) & F.col("typeid").isin(*type_ids))
    aggs = [
        F.max(F.when(F.col("typeid") == t, F.struct(F.col("id").alias("i"), F.col("value").alias("v")))).alias(name)
        for t, name in types
    ]
    grouped = live.groupBy("objectid").agg(*aggs)
    return grouped.select("objectid", *[F.col(f"{name}.v").alias(name) for _, name in types])
