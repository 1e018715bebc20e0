"""Address labels and formatted addresses.

Each object is labelled once, by its registry level, in three word styles
(abbreviated type words, full type words, no type words). The chain walk then
carries every node's level and labels from root to leaf, so a full address in
any style or format is an ``array_join`` over the node's own chain: no per-node
re-formatting of ancestors and no regrouping after the walk.

Type dictionaries are tiny and bounded (tens of rows per dictionary); they are
broadcast only after their row count has been checked against a limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import full_word, join_words, short_word
from .hierarchy import chains, valid_objects
from .records import latest_active

STYLES = ((True, "t"), (False, "f"), (None, "n"))
"""Word styles: abbr true = short words, false = full words, NULL = no words."""

LABELS = [f"label_{s}" for _, s in STYLES]

DICT_BROADCAST_MAX_ROWS = 1_000_000

# Levels kept by each address format (1 = everything).
FORMAT_LEVELS = {
    1: None,
    2: (4, 5, 6, 7, 8, 9, 10, 11, 12, 17),
    3: (7, 8, 9, 10, 11, 12, 17),
    4: (1, 2, 3, 4, 5, 6),
    5: (1, 2, 3),
    6: (4, 5, 6),
    7: (7, 8),
    8: (9, 10, 11, 12, 17),
}
OWN_LABEL_FORMAT = 9
KNOWN_LEVELS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 17)
PLACE_LEVELS = (1, 2, 3, 4, 5, 6, 7, 8)
NAME_FIRST_LEVELS = (1, 2, 3)


def bounded_broadcast(df: DataFrame, max_rows: int = DICT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only if its row count is within ``max_rows``; otherwise join normally."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def type_words(object_types: DataFrame) -> DataFrame:
    """Abbreviated and full type words of every dictionary row."""
    return object_types.select(
        "dict", "id", "level", short_word(F.col("shortname")).alias("short_word"), full_word(F.col("name")).alias("full_word")
    )


class Dictionaries:
    """Type-word lookups, one row per key, checked for size once and broadcast."""

    def __init__(self, object_types: DataFrame):
        from ..session import cut_lineage

        # One size check on the source bounds every lookup derived from it.
        small = object_types.limit(DICT_BROADCAST_MAX_ROWS + 1).count() <= DICT_BROADCAST_MAX_ROWS
        hint = F.broadcast if small else (lambda df: df)
        rows = object_types.select("dict", "id", "level", "shortname", "name").dropDuplicates(["dict", "id"])
        tw = rows.select("*", short_word(F.col("shortname")).alias("short_word"), full_word(F.col("name")).alias("full_word"))
        # Materialized once: every label query reuses these without re-deriving them.
        best = F.max(F.struct(F.col("id").alias("i"), "short_word", "full_word"))
        places = (
            tw.where(F.col("dict") == "addr_obj_types")
            .groupBy("level", "shortname")
            .agg(best.alias("_b"))
            .select("level", "shortname", "_b.short_word", "_b.full_word")
        )
        self.places = hint(cut_lineage(places))
        by_id = cut_lineage(tw.where(F.col("dict") != "addr_obj_types").select("dict", "id", "short_word", "full_word", F.col("name").alias("type_name")))
        self._by_id = {d: hint(by_id.where(F.col("dict") == d).drop("dict")) for d in ("house_types", "apartment_types", "room_types")}

    def by_id(self, dict_name: str, prefix: str) -> DataFrame:
        d = self._by_id[dict_name]
        return d.select(
            F.col("id").alias(f"{prefix}_id"),
            F.col("short_word").alias(f"{prefix}_t"),
            F.col("full_word").alias(f"{prefix}_f"),
            F.col("type_name").alias(f"{prefix}_name"),
        )


def _styled(label_fn) -> list[Column]:
    return [label_fn(s).alias(f"label_{s}") for _, s in STYLES]


def _word(prefix: str, style: str) -> Column:
    if style == "n":
        return F.lit(None).cast("string")
    return F.col(f"{prefix}_{style}")


def _registry(reestr_objects: DataFrame, levels) -> DataFrame:
    return (
        reestr_objects.where(F.col("isactive") & F.col("levelid").isin(*levels))
        .select("objectid", "levelid")
        .dropDuplicates(["objectid"])
    )


def place_labels(reestr_objects: DataFrame, addr_obj: DataFrame, dicts: Dictionaries, objects: DataFrame | None = None) -> DataFrame:
    """``objectid, label_t, label_f, label_n`` for active objects of levels 1-8."""
    objs = objects if objects is not None else _registry(reestr_objects, PLACE_LEVELS)
    objs = objs.where(F.col("levelid").isin(*PLACE_LEVELS))
    rows = latest_active(addr_obj, ["name", "typename"])
    j = objs.join(rows, "objectid", "left")
    j = j.join(
        dicts.places.select(F.col("level").alias("_lv"), F.col("shortname").alias("_sn"), F.col("short_word").alias("w_t"), F.col("full_word").alias("w_f")),
        (F.col("levelid") == F.col("_lv")) & (F.col("typename") == F.col("_sn")),
        "left",
    )
    name_first = F.col("levelid").isin(*NAME_FIRST_LEVELS)

    def label(style):
        w = _word("w", style)
        return F.when(name_first, join_words(F.col("name"), w)).otherwise(join_words(w, F.col("name")))

    return j.select("objectid", *_styled(label))


def house_labels(reestr_objects: DataFrame, houses: DataFrame, dicts: Dictionaries, objects: DataFrame | None = None) -> DataFrame:
    objs = objects if objects is not None else _registry(reestr_objects, (10,))
    objs = objs.where(F.col("levelid") == 10)
    rows = latest_active(houses, ["housenum", "housetype", "addnum1", "addtype1", "addnum2", "addtype2"])
    j = objs.join(rows, "objectid", "left")
    for typ, prefix in (("housetype", "h"), ("addtype1", "a1"), ("addtype2", "a2")):
        d = dicts.by_id("house_types", prefix)
        j = j.join(d, F.col(typ) == F.col(f"{prefix}_id"), "left")

    def label(style):
        return join_words(
            _word("h", style), F.col("housenum"), _word("a1", style), F.col("addnum1"), _word("a2", style), F.col("addnum2")
        )

    return j.select("objectid", *_styled(label))


def unit_labels(reestr_objects, apartments, units, dicts: Dictionaries, objects: DataFrame | None = None) -> DataFrame:
    objs = objects if objects is not None else _registry(reestr_objects, (11, 12))
    parts = []
    for level, table, type_col, dict_name in (
        (11, apartments, "aparttype", "apartment_types"),
        (12, units.where(F.col("kind") == "rooms"), "roomtype", "room_types"),
    ):
        rows = latest_active(table, ["number", type_col])
        j = objs.where(F.col("levelid") == level).join(rows, "objectid", "left")
        j = j.join(dicts.by_id(dict_name, "u"), F.col(type_col) == F.col("u_id"), "left")
        parts.append(j.select("objectid", *_styled(lambda s: join_words(_word("u", s), F.col("number")))))
    return parts[0].unionByName(parts[1])


def numbered_labels(units: DataFrame, objects: DataFrame) -> DataFrame:
    """Levels 9 and 17: the stored number of the active land-plot or parking-place row."""
    rows = latest_active(units.where(F.col("kind").isin("steads", "carplaces")), ["number"])
    j = objects.where(F.col("levelid").isin(9, 17)).join(rows, "objectid", "left")
    lab = F.when(F.col("number") == "", F.lit(None)).otherwise(F.col("number"))
    return j.select("objectid", *[lab.alias(f"label_{s}") for _, s in STYLES])


def unknown_label(levelid: str, objectid: str) -> Column:
    return F.concat(F.lit("unknown levelid: "), F.col(levelid).cast("string"), F.lit(" for objectid: "), F.col(objectid).cast("string"))


def unknown_labels(objects: DataFrame) -> DataFrame:
    lab = unknown_label("levelid", "objectid")
    j = objects.where(~F.col("levelid").isin(*KNOWN_LEVELS) | F.col("levelid").isNull())
    return j.select("objectid", *[lab.alias(f"label_{s}") for _, s in STYLES])


def object_labels(tables: dict[str, DataFrame], objects: DataFrame, dicts: Dictionaries | None = None) -> DataFrame:
    """Labels in all three styles for ``objects`` (``objectid, levelid``), chosen by level.

    Returns ``objectid, levelid, label_t, label_f, label_n`` with one row per object.
    """
    dicts = dicts or Dictionaries(tables["object_types"])
    r = tables["reestr_objects"]
    labelled = (
        place_labels(r, tables["addr_obj"], dicts, objects)
        .unionByName(house_labels(r, tables["houses"], dicts, objects))
        .unionByName(unit_labels(r, tables["apartments"], tables["units"], dicts, objects))
        .unionByName(numbered_labels(tables["units"], objects))
        .unionByName(unknown_labels(objects))
    )
    return objects.select("objectid", "levelid").join(labelled, "objectid", "left")


def _explode_styles(df: DataFrame, keep: list[str]) -> DataFrame:
    styles = F.array(
        *[F.struct(F.lit(a).cast("boolean").alias("abbr"), F.col(f"label_{s}").alias("label")) for a, s in STYLES]
    )
    return df.select(*keep, F.explode(styles).alias("_s")).select(*keep, "_s.abbr", "_s.label")


def label_places(tables) -> DataFrame:
    """Labels of active places (levels 1-8) in the three word styles: ``objectid, abbr, label``."""
    dicts = Dictionaries(tables["object_types"])
    return _explode_styles(place_labels(tables["reestr_objects"], tables["addr_obj"], dicts), ["objectid"])


def label_houses(tables) -> DataFrame:
    dicts = Dictionaries(tables["object_types"])
    return _explode_styles(house_labels(tables["reestr_objects"], tables["houses"], dicts), ["objectid"])


def label_units(tables) -> DataFrame:
    dicts = Dictionaries(tables["object_types"])
    return _explode_styles(unit_labels(tables["reestr_objects"], tables["apartments"], tables["units"], dicts), ["objectid"])


def label_objects(tables) -> DataFrame:
    """Each valid object's own abbreviated label: ``objectid, levelid, label``."""
    valid = valid_objects(tables["reestr_objects"], tables["adm_hierarchy"]).select("objectid", "levelid")
    labs = object_labels(tables, valid)
    return labs.select("objectid", "levelid", F.col("label_t").alias("label"))


def valid_labels(tables: dict[str, DataFrame], labels: list[str] = LABELS) -> DataFrame:
    """Valid objects with their parent, level and labels, materialized once.

    Columns: ``objectid, parentobjid, levelid`` and those of ``label_t, label_f, label_n`` asked for.
    """
    from ..session import cut_lineage

    # Materialized first: the labels of every level read it, and would each work it out again in the same tasks.
    valid = cut_lineage(valid_objects(tables["reestr_objects"], tables["adm_hierarchy"]).drop("path"))
    labs = object_labels(tables, valid.select("objectid", "levelid"))
    labelled = valid.select("objectid", "parentobjid").join(labs, "objectid")
    return cut_lineage(labelled.select("objectid", "parentobjid", "levelid", *labels))


def labelled_chains(tables: dict[str, DataFrame], labelled: DataFrame | None = None) -> DataFrame:
    """Chains of valid objects with every node's level and three labels.

    Columns: ``objectid, chain`` with ``chain: array<struct<objectid, levelid, label_t, label_f, label_n>>``.
    """
    nodes = labelled if labelled is not None else valid_labels(tables)
    return chains(nodes, ["objectid", "levelid", "label_t", "label_f", "label_n"])


def chain_address(chain: Column, style: str = "t", levels=None) -> Column:
    """Join the non-empty labels of the chain's nodes (optionally only some levels), root first."""
    nodes = chain
    if levels is not None:
        nodes = F.filter(chain, lambda x: x["levelid"].isin(*levels) | ~x["levelid"].isin(*KNOWN_LEVELS))
    labels = F.filter(F.transform(nodes, lambda x: x[f"label_{style}"]), lambda l: l.isNotNull() & (l != ""))
    joined = F.array_join(labels, ", ")
    return F.when(joined == "", F.lit(None)).otherwise(joined)


def full_address(tables, chained: DataFrame | None = None) -> DataFrame:
    """Full abbreviated address of every registry object: ``objectid, address`` (NULL if none)."""
    if chained is None:  # only the labels that the address joins go down the hierarchy
        chained = chains(valid_labels(tables, ["label_t"]), ["label_t"])
    ids = tables["reestr_objects"].select("objectid").distinct()
    return ids.join(chained.select("objectid", chain_address(F.col("chain")).alias("address")), "objectid", "left")


def full_address_styles(tables, chained: DataFrame | None = None) -> DataFrame:
    """Full addresses with full type words (abbr false) and with none (abbr NULL)."""
    chained = chained if chained is not None else labelled_chains(tables)
    ids = tables["reestr_objects"].select("objectid").distinct()
    styled = chained.select(
        "objectid",
        F.explode(
            F.array(
                F.struct(F.lit(False).alias("abbr"), chain_address(F.col("chain"), "f").alias("address")),
                F.struct(F.lit(None).cast("boolean").alias("abbr"), chain_address(F.col("chain"), "n").alias("address")),
            )
        ).alias("_a"),
    )
    return _styles_outer(ids, styled)


def _styles_outer(ids: DataFrame, styled: DataFrame) -> DataFrame:
    # Every object gets both styles; objects without a chain get NULL addresses.
    both = F.array(F.lit(False), F.lit(None).cast("boolean"))
    grid = ids.select("objectid", F.explode(both).alias("abbr"))
    s = styled.select("objectid", F.col("_a.abbr").alias("abbr"), F.col("_a.address").alias("address"))
    return grid.join(s, grid.objectid.eqNullSafe(s.objectid) & grid.abbr.eqNullSafe(s.abbr), "left").select(
        grid.objectid, grid.abbr, s.address
    )


def address_formats(tables, chained: DataFrame | None = None) -> DataFrame:
    """Addresses of every valid object in the nine formats: ``objectid, fmt, address``.

    Format 9 is the object's own label: it needs validity only, so objects without
    a chain (on or below a cycle) still have it.
    """
    if chained is None:
        labelled = valid_labels(tables)
        chained = labelled_chains(tables, labelled)
        own_labels = labelled.select("objectid", F.col("label_t").alias("label"))
    else:
        own_labels = label_objects(tables).select("objectid", "label")
    per_fmt = [F.struct(F.lit(f).alias("fmt"), chain_address(F.col("chain"), "t", lv).alias("address")) for f, lv in FORMAT_LEVELS.items()]
    chained_rows = chained.select("objectid", F.explode(F.array(*per_fmt)).alias("_f")).select("objectid", "_f.fmt", "_f.address")
    own = own_labels.select("objectid", F.lit(OWN_LABEL_FORMAT).alias("fmt"), F.col("label").alias("address"))
    out = chained_rows.unionByName(own)
    return out.where(F.col("address").isNotNull() & (F.col("address") != "")).select(
        "objectid", F.col("fmt").cast("int").alias("fmt"), "address"
    )


def address_format_styles(tables) -> DataFrame:
    """Addresses of every valid object in all nine formats and three word styles: ``objectid, fmt, abbr, address``.

    ``abbr`` is true for abbreviated type words, false for full ones and NULL for none.
    """
    labelled = valid_labels(tables)

    def entry(fmt: int, abbr: bool | None, address: Column) -> Column:
        return F.struct(F.lit(fmt).alias("fmt"), F.lit(abbr).cast("boolean").alias("abbr"), address.alias("address"))

    formats = [entry(fmt, abbr, chain_address(F.col("chain"), style, levels)) for fmt, levels in FORMAT_LEVELS.items() for abbr, style in STYLES]
    own = [entry(OWN_LABEL_FORMAT, abbr, F.col(f"label_{style}")) for abbr, style in STYLES]
    rows = labelled_chains(tables, labelled).select("objectid", F.inline(F.array(*formats)))
    rows = rows.unionByName(labelled.select("objectid", F.inline(F.array(*own))))
    return rows.where(F.col("address") != "")


def normalized_address(text: Column) -> Column:
    """Address text compared loosely: lower case, ё as е, single spaces, no spaces before commas."""
    t = F.translate(F.lower(text), "ё", "е")
    t = F.regexp_replace(t, r"\s+", " ")
    t = F.regexp_replace(t, r" ,", ",")
    return F.trim(t)


def address_lookup(addresses: DataFrame, queries: DataFrame) -> DataFrame:
    """Objects whose full address equals each query text after normalization.

    ``addresses``: ``objectid, address``; ``queries``: ``query_id, text``.
    Returns ``query_id, objectid, address``; a query matching no address gives no
    row, and one matching several objects (same address) gives each.
    """
    a = addresses.where(F.col("address").isNotNull()).select("objectid", "address", normalized_address(F.col("address")).alias("_k"))
    q = queries.where(F.col("text").isNotNull()).select("query_id", normalized_address(F.col("text")).alias("_k"))
    return q.join(a, "_k").select("query_id", "objectid", "address")
