"""Hierarchy traversal over the administrative parent edges.

The hierarchy is stored as ``objectid -> parentobjid`` edges; parent 0 ends a walk.
Two loops serve every traversal:

* ``chains`` walks *down* from roots, one join per tree level, carrying a payload
  array (ids, labels, tokens) from parent to child. Each object is reached once,
  from its only parent, so nothing is deduplicated; objects on or below a cycle are
  never reached from a root and get no chain.
* ``closure`` expands (seed, object) pairs along a step relation until no new pair
  appears. It removes pairs already reached, so cycles and shared subtrees end.

Both cut lineage with a checkpoint per round and hold the static side (edges or
nodes) cached by the join key until they end, so a round shuffles only its frontier.
A hot parent (a city with a third of all buildings) is spread over several salt
buckets of the static side, and its frontier row is copied to each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, cut_lineage_counted, hold_partitioned

HOT_KEY_ROWS = 1_000_000
"""A join key with more rows than this is split over several salt buckets."""

HOT_LIST_AS_LITERAL = 10_000
"""Hot keys up to this many are inlined as a map literal instead of a broadcast join."""


class Salting:
    """Exact salted join of a static side whose join key may be hot.

    Keys with more than ``hot_rows`` rows are spread over ``ceil(rows / hot_rows)``
    buckets by a hash of ``spread``; the probe side copies each hot key's rows
    once per bucket. The hot list holds at most ``rows / hot_rows`` keys, a bound
    set by the data and the threshold, so it is read once: with no hot key the
    join is a plain equi-join, a short list becomes a map literal, and a long one
    a broadcast join. Nothing is dropped or sampled.
    """

    def __init__(self, df: DataFrame, key: str, spread: str, hot_rows: int = HOT_KEY_ROWS):
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        hot = cut_lineage(
            counts.where(F.col("_n") > hot_rows).select(
                F.col(key).alias("_hk"), F.ceil(F.col("_n") / F.lit(hot_rows)).cast("int").alias("_salts")
            )
        )
        n_hot = hot.limit(HOT_LIST_AS_LITERAL + 1).count()
        self.hot = hot
        self.literal = None
        if n_hot == 0:
            self.mode = "none"
        elif n_hot <= HOT_LIST_AS_LITERAL:
            self.mode = "literal"
            pairs = [x for r in hot.collect() for x in (F.lit(r["_hk"]), F.lit(r["_salts"]))]
            self.literal = F.create_map(*pairs)
        else:
            self.mode = "broadcast"
        self.key, self.spread = key, spread
        self.static = self._salt_static(df)

    def _salts(self, key_col):
        return F.coalesce(F.element_at(self.literal, key_col), F.lit(1)) if self.mode == "literal" else F.col("_salts")

    def _salt_static(self, df: DataFrame) -> DataFrame:
        if self.mode == "none":
            return df.withColumn("_salt", F.lit(0))
        if self.mode == "literal":
            return df.withColumn("_salt", F.pmod(F.xxhash64(F.col(self.spread)), self._salts(F.col(self.key))).cast("int"))
        j = df.join(F.broadcast(self.hot), F.col(self.key) == F.col("_hk"), "left")
        bucket = F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(F.col(self.spread)), F.col("_salts")))
        return j.select(*df.columns, bucket.cast("int").alias("_salt"))

    def probe(self, df: DataFrame, key: str) -> DataFrame:
        """``df`` with ``_psalt``: one copy per bucket of its key (one copy for ordinary keys)."""
        if self.mode == "none":
            return df.withColumn("_psalt", F.lit(0))
        if self.mode == "literal":
            return df.withColumn("_psalt", F.explode(F.sequence(F.lit(0), self._salts(F.col(key)) - 1)))
        j = df.join(F.broadcast(self.hot), F.col(key) == F.col("_hk"), "left")
        buckets = F.when(F.col("_salts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
        return j.select(*df.columns, F.explode(buckets).alias("_psalt"))


def active_edges(adm_hierarchy: DataFrame) -> DataFrame:
    return adm_hierarchy.where(F.col("isactive"))


def chosen_edges(adm_hierarchy: DataFrame) -> DataFrame:
    """Per object, its active edge with the highest id: ``objectid, parentobjid, path``."""
    e = active_edges(adm_hierarchy)
    best = F.max(F.struct(F.col("id").alias("i"), F.col("parentobjid").alias("p"), F.col("path").alias("path")))
    return e.groupBy("objectid").agg(best.alias("_e")).select(
        "objectid", F.col("_e.p").alias("parentobjid"), F.col("_e.path").alias("path")
    )


def active_registry(reestr_objects: DataFrame) -> DataFrame:
    """One row per object with an active registry row: ``objectid, levelid``."""
    return (
        reestr_objects.where(F.col("isactive"))
        .groupBy("objectid")
        .agg(F.max("levelid").alias("levelid"))
    )


def valid_objects(reestr_objects: DataFrame, adm_hierarchy: DataFrame) -> DataFrame:
    """Objects with an active registry row and an active edge, with the chosen edge's parent.

    Columns: ``objectid, levelid, parentobjid, path``.
    """
    return active_registry(reestr_objects).join(chosen_edges(adm_hierarchy), "objectid")


def chains(nodes: DataFrame, payload: list[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Root-to-node chains through eligible nodes.

    ``nodes`` holds the eligible nodes: ``objectid, parentobjid`` plus ``payload``
    columns. A node whose parent is NULL, 0 or not eligible is a root. A child's
    chain is its parent's chain with the child's payload struct appended.

    Returns ``objectid, chain`` where ``chain`` is ``array<struct<payload>>``,
    root first. Nodes on or below a cycle are absent.
    """
    # Nodes are held partitioned on (parent, bucket): every round
    # looks children up by parent, so only the frontier is shuffled per round, and
    # a parent with very many children is spread over several buckets.
    # Materialized first: sizing the parents and bucketing both read it.
    node = cut_lineage(nodes.select("objectid", "parentobjid", F.struct(*[F.col(c) for c in payload]).alias("_p")))
    salting = Salting(node, "parentobjid", "objectid", hot_rows)
    node = hold_partitioned(salting.static, "parentobjid", "_salt")
    by_parent = node.where(F.col("parentobjid").isNotNull() & (F.col("parentobjid") != 0))
    eligible = node.select(F.col("objectid").alias("_eid"))
    roots = node.join(eligible, node.parentobjid == eligible._eid, "left_anti")
    frontier = cut_lineage(roots.select("objectid", F.array("_p").alias("chain")))
    levels = [frontier]
    while True:
        probe = salting.probe(frontier.select(F.col("objectid").alias("_par"), "chain"), "_par")
        nxt = by_parent.join(probe, (by_parent.parentobjid == F.col("_par")) & (by_parent._salt == F.col("_psalt")))
        nxt, n = cut_lineage_counted(nxt.select("objectid", F.concat("chain", F.array("_p")).alias("chain")))
        if n == 0:
            break
        levels.append(nxt)
        frontier = nxt
    node.unpersist()
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def closure(seeds: DataFrame, steps: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """All (seed, objectid) pairs reachable from ``seeds`` along ``steps``.

    ``seeds``: ``seed, objectid`` start pairs (included in the result).
    ``steps``: ``src, dst`` edges to follow. Distinct pairs; cycles end.

    Pairs reached so far are held as one part per round, each hash-partitioned on
    ``(seed, objectid)``. A round's candidates are deduplicated on the same key, so
    the anti-joins against the parts are co-partitioned: only the candidates move,
    and a part is shuffled once, however many rounds follow.
    """
    salting = Salting(cut_lineage(steps.select("src", "dst").distinct()), "src", "dst", hot_rows)
    steps = hold_partitioned(salting.static, "src", "_salt")
    parts = [cut_lineage(seeds.select("seed", "objectid").distinct())]
    held = [hold_partitioned(parts[0], "seed", "objectid")]
    frontier = parts[0]
    while True:
        probe = salting.probe(frontier, "objectid")
        step = probe.join(steps, (probe.objectid == steps.src) & (F.col("_psalt") == steps._salt))
        new = step.select("seed", F.col("dst").alias("objectid")).distinct()
        for part in held:
            # Renamed, so that the join takes the held rows as they are.
            part = part.select(F.col("seed").alias("_seed"), F.col("objectid").alias("_objectid"))
            new = new.join(part, (F.col("seed") == F.col("_seed")) & (F.col("objectid") == F.col("_objectid")), "left_anti")
        new, n = cut_lineage_counted(new)
        if n == 0:
            break
        parts.append(new)
        held.append(hold_partitioned(new, "seed", "objectid"))
        frontier = new
    for table in (steps, *held):
        table.unpersist()
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reach(seeds: DataFrame, steps: DataFrame) -> DataFrame:
    """Objects reachable from a set of ``objectid`` seeds along ``src -> dst`` steps (no seed column)."""
    pairs = closure(seeds.select(F.lit(0).cast("bigint").alias("seed"), "objectid"), steps)
    return pairs.select("objectid")


# ---------------------------------------------------------------- per-seed walks


def _down_steps(adm_hierarchy: DataFrame) -> DataFrame:
    return active_edges(adm_hierarchy).select(F.col("parentobjid").alias("src"), F.col("objectid").alias("dst"))


def descendants(reestr_objects: DataFrame, adm_hierarchy: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each seed with every object below it through active edges.

    Only the seed must be registry-active; objects below it need not be.
    """
    ok = seeds.select(F.col("objectid")).distinct().join(active_registry(reestr_objects), "objectid", "left_semi")
    start = ok.select(F.col("objectid").alias("seed"), "objectid")
    return closure(start, _down_steps(adm_hierarchy)).select("seed", "objectid")


def ancestors(reestr_objects: DataFrame, adm_hierarchy: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each seed with every object above it through active edges with a parent above 0."""
    ok = seeds.select(F.col("objectid")).distinct().join(active_registry(reestr_objects), "objectid", "left_semi")
    start = ok.select(F.col("objectid").alias("seed"), "objectid")
    up = active_edges(adm_hierarchy).where(F.col("parentobjid") > 0).select(
        F.col("objectid").alias("src"), F.col("parentobjid").alias("dst")
    )
    return closure(start, up).select("seed", "objectid")


def has_ancestor(adm_hierarchy: DataFrame, pairs: DataFrame) -> DataFrame:
    """Whether ``ancestor_id`` is a non-final component of a stored path of ``objectid``.

    Inactive edges count; an unknown object gives false. ``pairs``: ``objectid, ancestor_id``.
    """
    comps = adm_hierarchy.select(
        "objectid",
        F.explode(F.slice(F.split(F.col("path"), r"\."), 1, F.greatest(F.size(F.split(F.col("path"), r"\.")) - 1, F.lit(0)))).alias("comp"),
    ).distinct()
    p = pairs.select("objectid", "ancestor_id").distinct()
    hit = p.join(
        comps,
        (p.objectid == comps.objectid) & (F.col("ancestor_id").cast("string") == comps.comp),
        "left_semi",
    ).select("objectid", "ancestor_id", F.lit(True).alias("is_ancestor"))
    return p.join(hit, ["objectid", "ancestor_id"], "left").select(
        "objectid", "ancestor_id", F.coalesce(F.col("is_ancestor"), F.lit(False)).alias("is_ancestor")
    )


def lineage(reestr_objects: DataFrame, adm_hierarchy: DataFrame) -> DataFrame:
    """Root-to-object chain of every valid object through valid ancestors.

    Columns: ``objectid, depth, chain`` (objectids, root first).
    """
    nodes = valid_objects(reestr_objects, adm_hierarchy)
    ch = chains(nodes, ["objectid"])
    return ch.select(
        "objectid", F.size("chain").cast("int").alias("depth"), F.transform("chain", lambda x: x["objectid"]).alias("chain")
    )


def path_mismatch(reestr_objects: DataFrame, adm_hierarchy: DataFrame) -> DataFrame:
    """Objects whose stored path is NULL or differs from the dotted chain of valid ancestors."""
    nodes = valid_objects(reestr_objects, adm_hierarchy)
    ch = chains(nodes, ["objectid"])
    chain_path = F.array_join(F.transform("chain", lambda x: x["objectid"].cast("string")), ".")
    joined = ch.select("objectid", chain_path.alias("chain_path")).join(nodes.select("objectid", "path"), "objectid")
    return joined.where(F.col("path").isNull() | (F.col("path") != F.col("chain_path"))).select("objectid", "path", "chain_path")


# ---------------------------------------------------------------- territories


def _guarded_down_steps(reestr_objects: DataFrame, adm_hierarchy: DataFrame) -> DataFrame:
    """Active edges whose child has an active registry row: an inactive node cuts its subtree."""
    act = active_registry(reestr_objects).select("objectid")
    e = active_edges(adm_hierarchy).join(act, "objectid", "left_semi")
    return e.select(F.col("parentobjid").alias("src"), F.col("objectid").alias("dst"))


def catalog_seeds(seed_catalog: DataFrame, reestr_objects: DataFrame, adm_hierarchy: DataFrame) -> DataFrame:
    """Active catalog entries whose object is registry-active and has an active edge."""
    act = active_registry(reestr_objects).select("objectid")
    edged = active_edges(adm_hierarchy).select("objectid")
    return (
        seed_catalog.where(F.col("is_active"))
        .select("objectid")
        .distinct()
        .join(act, "objectid", "left_semi")
        .join(edged, "objectid", "left_semi")
    )


def catalog_descendants(seed_catalog, reestr_objects, adm_hierarchy) -> DataFrame:
    """Objects in the territories of the active seeds; inactive nodes prune their subtrees."""
    seeds = catalog_seeds(seed_catalog, reestr_objects, adm_hierarchy)
    return reach(seeds, _guarded_down_steps(reestr_objects, adm_hierarchy)).distinct()


def catalog_ancestors(seed_catalog, reestr_objects, adm_hierarchy) -> DataFrame:
    """Objects above the active seed territories, minus every catalog entry."""
    seeds = catalog_seeds(seed_catalog, reestr_objects, adm_hierarchy)
    valid = valid_objects(reestr_objects, adm_hierarchy).select("objectid")
    up = active_edges(adm_hierarchy).select(F.col("objectid").alias("src"), F.col("parentobjid").alias("dst"))
    up = up.join(valid.withColumnRenamed("objectid", "dst"), "dst", "left_semi")
    reached = reach(seeds, up).distinct()
    return reached.join(seed_catalog.select("objectid"), "objectid", "left_anti")


def territory_members(seed_catalog, reestr_objects, adm_hierarchy) -> DataFrame:
    """``seed, objectid`` for every active seed and each object in its territory."""
    seeds = catalog_seeds(seed_catalog, reestr_objects, adm_hierarchy)
    start = seeds.select(F.col("objectid").alias("seed"), "objectid")
    return closure(start, _guarded_down_steps(reestr_objects, adm_hierarchy))


def descendant_counts(reestr_objects: DataFrame, adm_hierarchy: DataFrame) -> DataFrame:
    """Children and descendants of every valid object, to size territories and spot skew.

    Counted over active edges whose child is registry-active; the object itself is
    never counted, even when a cycle leads back to it.
    """
    valid = valid_objects(reestr_objects, adm_hierarchy).select("objectid", "levelid")
    steps = _guarded_down_steps(reestr_objects, adm_hierarchy)
    children = steps.groupBy("src").agg(F.countDistinct("dst").alias("n_children"))
    start = valid.select(F.col("objectid").alias("seed"), "objectid")
    pairs = closure(start, steps).where(F.col("seed") != F.col("objectid"))
    desc = pairs.groupBy("seed").agg(F.count(F.lit(1)).alias("n_descendants"))
    out = valid.join(children, valid.objectid == children.src, "left").join(desc, valid.objectid == desc.seed, "left")
    return out.select(
        valid.objectid,
        "levelid",
        F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        F.coalesce("n_descendants", F.lit(0)).cast("bigint").alias("n_descendants"),
    )


def hierarchy_integrity(reestr_objects: DataFrame, adm_hierarchy: DataFrame) -> DataFrame:
    """Active objects whose edge is missing, doubled, dangling, invalid, or on or below a cycle."""
    objs = active_registry(reestr_objects).select("objectid")
    edges = active_edges(adm_hierarchy)
    n_edges = edges.groupBy("objectid").agg(F.countDistinct("id").alias("n"))
    chosen = chosen_edges(adm_hierarchy).select("objectid", "parentobjid")
    any_reg = reestr_objects.select(F.col("objectid").alias("_r")).distinct()
    valid = valid_objects(reestr_objects, adm_hierarchy).select(F.col("objectid").alias("_v"))

    no_edge = objs.join(n_edges, "objectid", "left_anti").select("objectid", F.lit("no_active_edge").alias("problem"))
    several = objs.join(n_edges.where(F.col("n") > 1), "objectid", "left_semi").select(
        "objectid", F.lit("several_active_edges").alias("problem")
    )
    oc = objs.join(chosen, "objectid")
    nonroot = oc.where(F.col("parentobjid").isNull() | (F.col("parentobjid") != 0))
    missing = nonroot.join(any_reg, nonroot.parentobjid == any_reg._r, "left_anti").select(
        "objectid", F.lit("missing_parent").alias("problem")
    )
    invalid = (
        nonroot.join(any_reg, nonroot.parentobjid == any_reg._r, "left_semi")
        .join(valid, nonroot.parentobjid == valid._v, "left_anti")
        .select("objectid", F.lit("invalid_parent").alias("problem"))
    )
    # Walking up through chosen edges ends at parent 0 or at a node without an active
    # edge. Settle those ends first, then settle children top-down; what never
    # settles lies on or below a cycle.
    walk = chains(chosen, ["objectid"])
    settled = walk.select("objectid")
    cyc = oc.join(settled, "objectid", "left_anti").select("objectid", F.lit("cycle").alias("problem"))
    return no_edge.unionByName(several).unionByName(missing).unionByName(invalid).unionByName(cyc).distinct()


def subtree_by_name(addr_obj: DataFrame, adm_hierarchy: DataFrame, names: DataFrame, active_only: bool = False) -> DataFrame:
    """Everything strictly below any place row carrying each name, current or not.

    The first hop needs an active edge; later hops follow any edge unless
    ``active_only``. Columns: ``name, objectid``.
    """
    roots = addr_obj.select("objectid", "name").join(names.select("name").distinct(), "name").distinct()
    first_edges = active_edges(adm_hierarchy).select(F.col("parentobjid").alias("_p"), F.col("objectid").alias("_c"))
    first = roots.join(first_edges, roots.objectid == first_edges._p).select(F.col("name").alias("seed"), F.col("_c").alias("objectid"))
    edges = active_edges(adm_hierarchy) if active_only else adm_hierarchy
    steps = edges.select(F.col("parentobjid").alias("src"), F.col("objectid").alias("dst"))
    pairs = closure(first, steps)
    return pairs.select(F.col("seed").alias("name"), "objectid")


def catalog_audit(seed_catalog: DataFrame, reestr_objects: DataFrame, adm_hierarchy: DataFrame, successors: DataFrame) -> DataFrame:
    """Each catalog entry's state: why it is left out of the marts, what replaces it, and how it lies in others.

    ``successors`` is the result of ``active_successor``. Returns ``objectid, is_active``,
    ``status`` (``unknown``, ``retired``, ``detached`` or ``usable``), ``active_objectid``,
    ``n_objects`` (the size of its territory, itself included) and ``nested`` (whether it lies
    in the territory of another active entry).
    """
    known = reestr_objects.groupBy("objectid").agg(F.bool_or("isactive").alias("_alive"))
    edged = active_edges(adm_hierarchy).select("objectid").distinct().withColumn("_edged", F.lit(True))
    status = (
        F.when(F.col("_alive").isNull(), "unknown").when(~F.col("_alive"), "retired").when(F.col("_edged").isNull(), "detached").otherwise("usable")
    )
    entries = seed_catalog.select("objectid", "is_active").join(known, "objectid", "left").join(edged, "objectid", "left")
    entries = cut_lineage(entries.select("objectid", "is_active", status.alias("status")))
    usable = entries.where("status = 'usable'")
    pairs = closure(usable.select(F.col("objectid").alias("seed"), "objectid"), _guarded_down_steps(reestr_objects, adm_hierarchy))
    sizes = pairs.groupBy("seed").agg(F.count(F.lit(1)).alias("n_objects"))
    active = usable.where("is_active").select(F.col("objectid").alias("seed"))
    inside = pairs.where("seed <> objectid").join(entries.select("objectid"), "objectid", "left_semi").join(active, "seed", "left_semi")
    out = entries.join(sizes.withColumnRenamed("seed", "objectid"), "objectid", "left").join(successors, "objectid", "left")
    out = out.join(inside.select("objectid", F.lit(True).alias("nested")).distinct(), "objectid", "left")
    return out.select(
        "objectid", "is_active", "status", "active_objectid",
        F.coalesce("n_objects", F.lit(0)).alias("n_objects"), F.coalesce("nested", F.lit(False)).alias("nested"),
    )
