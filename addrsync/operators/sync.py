"""Incremental sync: releases, the pending plan, typing of raw records, upserts.

A region is loaded once from a full release and then kept current by applying
delta releases in version order; its watermark (``sync_state.version_sync``)
records the last release applied. Dictionaries are region 0.

Everything is a pure DataFrame transformation; ``store.RegistryStore`` persists
the results partition by partition. Applying many releases at once equals
applying them one by one: per (region, key) only the rows of the newest release
holding the key survive, which is one window over the changed keys, not one
pass per release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.schema_rules import attribute_name, column_name_expr, column_type_expr, typed_value
from ..session import cut_lineage
from ..sources.archive import archive_members

DICTIONARIES = ("addr_obj_types", "house_types", "apartment_types", "room_types")
UNIT_TABLES = ("rooms", "steads", "carplaces")
REGIONAL_TARGETS = {
    "reestr_objects": "reestr_objects",
    "adm_hierarchy": "adm_hierarchy",
    "addr_obj": "addr_obj",
    "houses": "houses",
    "apartments": "apartments",
    "rooms": "units",
    "steads": "units",
    "carplaces": "units",
    "houses_params": "houses_params",
}
"""Archive table -> typed regional table."""

MANIFEST_DATE_PATTERN = "yyyy.MM.dd"


def merge_key(table: str) -> list[str]:
    """Key columns of a typed table's upsert, besides ``region``."""
    if table == "reestr_objects":
        return ["objectid"]
    if table == "units":
        return ["kind", "id"]
    return ["id"]


# ---------------------------------------------------------------- releases


def release_manifest(releases: DataFrame, date_pattern: str = MANIFEST_DATE_PATTERN) -> DataFrame:
    """Release table built from repeated fetches of the release list.

    Fetches are processed in time order from an empty table: each appends the
    entries above the maximum known before it. That maximum is a running max over
    earlier fetches, so the whole history is one window over the (few) fetches.
    """
    per_fetch = releases.groupBy("fetched_at").agg(F.max("version_id").alias("fetch_max"))
    earlier = Window.orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    known = per_fetch.select("fetched_at", F.coalesce(F.max("fetch_max").over(earlier), F.lit(0)).alias("known_max"))
    appended = releases.join(F.broadcast(known), "fetched_at").where(F.col("version_id") > F.col("known_max"))
    first = appended.groupBy("version_id").agg(
        F.min(F.struct("fetched_at", "export_date", "delta_url", "full_url")).alias("_a")
    )
    latest = releases.groupBy("version_id").agg(F.max(F.struct("fetched_at", "delta_file", "full_file")).alias("_l"))
    return first.join(latest, "version_id").select(
        "version_id",
        F.to_date(F.col("_a.export_date"), date_pattern).alias("export_date"),
        F.col("_a.delta_url").alias("delta_url"),
        F.col("_a.full_url").alias("full_url"),
        F.col("_a.fetched_at").alias("first_fetched_at"),
        F.col("_l.delta_file").alias("delta_file"),
        F.col("_l.full_file").alias("full_file"),
    )


def newest_full_version(manifest: DataFrame):
    row = manifest.where(F.col("full_file").isNotNull()).agg(F.max("version_id")).first()
    return row[0]


def pending_changes(manifest: DataFrame, sync_state: DataFrame, allow_gaps: bool = False) -> DataFrame:
    """For each stale region, the full snapshot and the delta releases it still needs.

    Never-loaded regions start from the newest local full release (seq 1). Deltas
    above the base follow in version order and stop before the first release
    whose delta archive is missing, unless ``allow_gaps``.
    Columns: ``region, version_id, archive, seq``.
    """
    stats = manifest.agg(
        F.max("version_id").alias("newest"), F.max(F.when(F.col("full_file").isNotNull(), F.col("version_id"))).alias("full_base")
    )
    stats_row = stats.first()
    newest, full_base = stats_row["newest"], stats_row["full_base"]
    if newest is None:
        return sync_state.sparkSession.createDataFrame([], "region int, version_id bigint, archive string, seq int")
    stale = sync_state.where(F.col("version_sync").isNull() | (F.col("version_sync") < F.lit(newest)))
    stale = stale.select(
        "region",
        F.col("version_sync").isNull().alias("needs_full"),
        F.coalesce(F.col("version_sync"), F.lit(full_base).cast("bigint")).alias("base"),
    ).where(F.col("base").isNotNull())
    rel = manifest.select("version_id", F.col("delta_file").isNotNull().alias("has_delta"))
    # Regions x releases is bounded by control-table sizes; the release list is broadcast.
    cand = stale.join(F.broadcast(rel), F.col("version_id") > F.col("base"))
    if not allow_gaps:
        gap = cand.where(~F.col("has_delta")).groupBy("region").agg(F.min("version_id").alias("first_gap"))
        cand = cand.join(gap, "region", "left").where(F.col("first_gap").isNull() | (F.col("version_id") < F.col("first_gap")))
    deltas = cand.where(F.col("has_delta")).select("region", "needs_full", "version_id", F.lit("delta").alias("archive"))
    fulls = stale.where("needs_full").select("region", "needs_full", F.col("base").alias("version_id"), F.lit("full").alias("archive"))
    rows = fulls.unionByName(deltas)
    order = Window.partitionBy("region").orderBy(F.when(F.col("archive") == "full", 0).otherwise(1), "version_id")
    return rows.select("region", "version_id", "archive", F.row_number().over(order).cast("int").alias("seq"))


def sync_status(releases: DataFrame, sync_state: DataFrame) -> DataFrame:
    """Each region's watermark beside the newest local full release and the newest known release."""
    row = releases.agg(
        F.max(F.when(F.col("full_file").isNotNull(), F.col("version_id"))).alias("latest_full"),
        F.max("version_id").alias("latest_version"),
    ).first()
    return sync_state.select(
        "region",
        "version_sync",
        F.lit(row["latest_full"]).cast("bigint").alias("latest_full"),
        F.lit(row["latest_version"]).cast("bigint").alias("latest_version"),
    )


def release_gaps(manifest: DataFrame, sync_state: DataFrame) -> DataFrame:
    """Announced releases without a downloaded delta, and how many synced regions each holds back."""
    gaps = manifest.where(F.col("delta_file").isNull()).select("version_id")
    synced = sync_state.where(F.col("version_sync").isNotNull()).select("region", "version_sync")
    waiting = gaps.join(F.broadcast(synced), F.col("version_sync") < F.col("version_id"))
    return waiting.groupBy("version_id").agg(F.count(F.lit(1)).alias("regions_waiting"))


# ---------------------------------------------------------------- typing


def conform(records: DataFrame, columns: list[tuple[str, str]], extra: dict | None = None) -> DataFrame:
    """Type attribute maps into columns by name; missing attributes are NULL.

    ``columns`` is ``[(name, spark_type)]``. ``region`` (and any name in ``extra``,
    a ``{name: Column}`` mapping) is taken from the record row, not its attributes.
    """
    extra = extra or {}
    out = []
    for name, typ in columns:
        if name in extra:
            out.append(extra[name].cast(typ).alias(name))
        elif name == "region":
            out.append(F.col("region").cast("int").alias(name))
        else:
            out.append(typed_value(F.col("attrs")[attribute_name(name)], typ, name).alias(name))
    return records.select(*out)


def table_columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def conform_houses(scan: DataFrame, houses_schema_df: DataFrame) -> DataFrame:
    """Typed house records of all kept members, with their release."""
    cols = [("version_id", "bigint")] + table_columns(houses_schema_df)
    recs = scan.where(F.col("table") == "houses")
    return conform(recs, cols, {"version_id": F.col("version_id")})


def conform_regional(scan: DataFrame, typed: dict[str, DataFrame], keep: list[str] | None = None) -> dict[str, DataFrame]:
    """Type the records of every regional archive table into its typed table's columns.

    Returns ``{typed_table: rows}``; rooms, steads and carplaces go to ``units``
    with their kind. ``keep`` columns of ``scan`` ride along (e.g. ``version_id``).
    """
    keep = keep or []
    out: dict[str, DataFrame] = {}
    for arch, target in REGIONAL_TARGETS.items():
        recs = scan.where(F.col("table") == arch)
        cols = table_columns(typed[target])
        extra = {k: F.col(k) for k in keep}
        if target == "units":
            extra["kind"] = F.lit(arch)
        rows = conform(recs, [(k, scan.schema[k].dataType.simpleString()) for k in keep] + cols, extra)
        out[target] = rows if target not in out else out[target].unionByName(rows)
    return out


# ---------------------------------------------------------------- schema discovery


def schema_discover(scan: DataFrame, version_id, regions: list[int] | None = None) -> DataFrame:
    """Typed schema of every table from all records of one full release.

    Columns: ``table, column, ordinal, type``. Names rank in byte order as written;
    tables seen in a region folder get a last ``region int`` column.
    """
    recs = scan.where((F.col("archive") == "full") & (F.col("version_id") == F.lit(version_id)))
    if regions is not None:
        recs = recs.where(F.col("region").isin(*regions))
    names = recs.select("table", "region", F.explode(F.map_keys("attrs")).alias("attr")).groupBy("table", "attr").agg(
        F.max((F.col("region") != 0).cast("int")).alias("regional")
    )
    w = Window.partitionBy("table").orderBy(F.col("attr").cast("binary"))
    cols = names.select(
        "table",
        column_name_expr(F.col("attr")).alias("column"),
        F.row_number().over(w).cast("int").alias("ordinal"),
        F.max("regional").over(Window.partitionBy("table")).alias("regional"),
        F.count(F.lit(1)).over(Window.partitionBy("table")).alias("n"),
    )
    typed = cols.select("table", "column", "ordinal", column_type_expr(F.col("column")).alias("type"))
    region_col = (
        cols.where(F.col("regional") == 1)
        .select("table", "n")
        .distinct()
        .select("table", F.lit("region").alias("column"), (F.col("n") + 1).cast("int").alias("ordinal"), F.lit("int").alias("type"))
    )
    return typed.unionByName(region_col)


def load_audit(scan: DataFrame, members: DataFrame, schema: DataFrame) -> DataFrame:
    """Per kept member: records read and loaded, skipped unknown tables, ignored attributes."""
    n_read = scan.groupBy("version_id", "archive", "member").agg(F.count(F.lit(1)).alias("n_read"))
    known = schema.select("table").distinct().withColumn("known", F.lit(True))
    keys = scan.select("version_id", "archive", "member", "table", F.explode(F.map_keys("attrs")).alias("attr"))
    attrs = keys.select("version_id", "archive", "member", "table", column_name_expr(F.col("attr")).alias("column")).distinct()
    unknown = attrs.join(schema.select("table", "column"), ["table", "column"], "left_anti").join(known, "table", "left_semi")
    unk = unknown.groupBy("version_id", "archive", "member").agg(F.array_sort(F.collect_set("column")).alias("unknown_attributes"))
    out = members.join(known, "table", "left").join(n_read, ["version_id", "archive", "member"], "left")
    out = out.join(unk, ["version_id", "archive", "member"], "left")
    is_known = F.coalesce(F.col("known"), F.lit(False))
    n = F.coalesce(F.col("n_read"), F.lit(0)).cast("bigint")
    return out.select(
        "version_id",
        "archive",
        "member",
        "table",
        "region",
        n.alias("n_read"),
        F.when(is_known, n).otherwise(F.lit(0).cast("bigint")).alias("n_loaded"),
        (~is_known).alias("skipped"),
        F.when(is_known, F.coalesce(F.col("unknown_attributes"), F.array().cast("array<string>"))).otherwise(
            F.array().cast("array<string>")
        ).alias("unknown_attributes"),
    )


GUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def value_validation(scan: DataFrame, schema: DataFrame) -> DataFrame:
    """Record values that do not fit their column's type: would fail a load."""
    known = schema.select("table").distinct()
    recs = scan.join(known, "table", "left_semi")
    kv = recs.select("version_id", "member", "line_no", "table", F.explode("attrs").alias("attr", "value"))
    kv = kv.withColumn("column", column_name_expr(F.col("attr")))
    kv = kv.join(schema.select("table", "column", "type"), ["table", "column"])
    v = F.col("value")
    bad_date = ~(v.rlike(r"^\d{4}-\d{2}-\d{2}$") & F.try_to_timestamp(v, F.lit("yyyy-MM-dd")).isNotNull())
    bad_long = ~(v.rlike(r"^-?\d+$") & v.try_cast("bigint").isNotNull())
    bad_bool = ~F.lower(v).isin("0", "1", "true", "false")
    bad_guid = ~v.rlike(GUID_PATTERN)
    bad = (
        F.when(F.instr(F.col("column"), "guid") > 0, bad_guid)
        .when(F.col("type") == "date", bad_date)
        .when(F.col("type") == "bigint", bad_long)
        .when(F.col("type") == "boolean", bad_bool)
        .when(F.col("type") == "int", bad_long)
        .otherwise(F.lit(False))
    )
    return kv.where((v != "") & bad).select("version_id", "member", "line_no", "table", "column", "value")


KEYED_TABLES = tuple(REGIONAL_TARGETS)


def duplicate_delta_keys(scan: DataFrame) -> DataFrame:
    """Keys listed more than once within one delta member."""
    recs = scan.where((F.col("archive") == "delta") & F.col("table").isin(*KEYED_TABLES))
    key_attr = F.when(F.col("table") == "reestr_objects", F.col("attrs")["OBJECTID"]).otherwise(F.col("attrs")["ID"])
    recs = recs.select(
        "version_id", "member", "table", "region", key_attr.try_cast("bigint").alias("key_value"),
        F.array_sort(F.map_entries("attrs")).alias("entries"),
    ).where(F.col("key_value").isNotNull())
    g = recs.groupBy("version_id", "member", "table", "region", "key_value").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("entries").alias("variants")
    )
    return g.where(F.col("n") > 1).select(
        "version_id", "member", "table", "region", "key_value", "n", (F.col("variants") == 1).alias("identical")
    )


# ---------------------------------------------------------------- upserts


def delta_upsert(base: DataFrame, delta: DataFrame, key: list[str]) -> DataFrame:
    """Within each region, drop base rows whose key occurs in the delta, then add every delta row.

    Whole rows are replaced; repeated delta keys are all kept; NULL keys match nothing.
    """
    keys = ["region"] + key
    present = delta.select(*keys).dropna().distinct()
    kept = base.join(present, keys, "left_anti").select(*base.columns)
    return kept.unionByName(delta.select(*base.columns))


def latest_release_rows(delta: DataFrame, key: list[str], order_col: str = "seq") -> DataFrame:
    """Per (region, key), the rows of the newest release holding it; NULL keys all survive."""
    keys = ["region"] + key
    has_key = F.lit(True)
    for k in key:
        has_key = has_key & F.col(k).isNotNull()
    keyed = delta.where(has_key)
    newest = keyed.groupBy(*keys).agg(F.max(order_col).alias("_top"))
    winners = keyed.join(newest, keys).where(F.col(order_col) == F.col("_top")).drop("_top")
    return winners.unionByName(delta.where(~has_key))


def replay(base: DataFrame, delta: DataFrame, key: list[str], order_col: str = "seq") -> DataFrame:
    """Apply many releases at once: equal to applying them one by one in ``order_col`` order."""
    win = latest_release_rows(delta, key, order_col)
    return delta_upsert(base, win.select(*base.columns), key)


def changed_regions(plan: DataFrame) -> list[int]:
    """Regions a plan touches; one per registry region at most, so a literal list."""
    return sorted(r["region"] for r in plan.select("region").distinct().collect())


def replay_regions(base: DataFrame, delta: DataFrame, key: list[str], regions: list[int]) -> DataFrame:
    """``replay`` limited to ``regions``: rows of other regions pass through untouched.

    The region list becomes a partition filter, so only the touched regions are
    read, shuffled and rewritten.
    """
    touched = F.col("region").isin(*regions) if regions else F.lit(False)
    return base.where(~touched).unionByName(replay(base.where(touched), delta, key))


def delta_plan(manifest: DataFrame, sync_state: DataFrame) -> DataFrame:
    """Delta releases pending for loaded regions: ``region, version_id, seq``."""
    plan = pending_changes(manifest, sync_state)
    synced = sync_state.where(F.col("version_sync").isNotNull()).select("region")
    return plan.where(F.col("archive") == "delta").join(synced, "region", "left_semi").select("region", "version_id", "seq")


def delta_replay(typed: dict[str, DataFrame], scan: DataFrame, manifest: DataFrame, sync_state: DataFrame):
    """Apply all pending deltas of every loaded region to the regional tables.

    Returns ``(tables, new_sync_state, plan)``; only regions in the plan change.
    """
    plan = cut_lineage(delta_plan(manifest, sync_state).where(F.col("region") != 0))
    # The pending records are parsed and typed once; every table's rewrite reads them.
    # A semi join picks lines before they are parsed, which the join that adds ``seq`` can't.
    release = ["region", "version_id"]
    recs = scan.where(F.col("archive") == "delta").join(F.broadcast(plan.select(*release)), release, "left_semi")
    recs = cut_lineage(recs.where(F.col("table").isin(*REGIONAL_TARGETS)).join(F.broadcast(plan), release))
    conformed = {name: cut_lineage(rows) for name, rows in conform_regional(recs, typed, keep=["seq"]).items()}
    regions = changed_regions(plan)
    out = {}
    for name, base in typed.items():
        if name not in conformed:
            out[name] = base
            continue
        out[name] = replay_regions(base, conformed[name], merge_key(name), regions)
    applied = plan.groupBy("region").agg(F.max("version_id").alias("applied"))
    state = advance_watermarks(sync_state, applied)
    return out, state, plan


def advance_watermarks(sync_state: DataFrame, applied: DataFrame) -> DataFrame:
    """Set ``version_sync`` of regions in ``applied`` (``region, applied``) to that version."""
    j = sync_state.join(F.broadcast(applied), "region", "left")
    return j.select("region", F.coalesce(F.col("applied"), F.col("version_sync")).cast("bigint").alias("version_sync"))


DICTIONARY_COLUMNS = [
    ("id", "bigint"),
    ("level", "bigint"),
    ("shortname", "string"),
    ("name", "string"),
    ("description", "string"),
    ("isactive", "boolean"),
    ("startdate", "date"),
    ("enddate", "date"),
    ("updatedate", "date"),
]


def replace_dictionaries(object_types: DataFrame, archive_lines: DataFrame, scan: DataFrame, plan: DataFrame) -> DataFrame:
    """Dictionaries after applying the region-0 releases in ``plan`` (``version_id, archive, seq``).

    A dictionary shipped in a release replaces the old one whole, even when its
    member is empty; the last release shipping it wins; absent ones are kept.
    """
    members = archive_members(archive_lines).where((F.col("region") == 0) & F.col("table").isin(*DICTIONARIES))
    shipped = members.join(F.broadcast(plan.select("version_id", "archive", "seq")), ["version_id", "archive"])
    last = shipped.groupBy("table").agg(F.max("seq").alias("seq"))
    # One release's members for each dictionary.
    chosen = cut_lineage(shipped.join(last, ["table", "seq"]).select("version_id", "archive", "member", F.col("table").alias("dict")))
    recs = scan.join(F.broadcast(chosen.select("version_id", "archive", "member")), ["version_id", "archive", "member"], "left_semi")
    recs = recs.withColumnRenamed("table", "dict")
    typed = conform(recs, [("dict", "string")] + DICTIONARY_COLUMNS, {"dict": F.col("dict")})
    typed = typed.withColumn("level", F.when(F.col("dict") == "addr_obj_types", F.col("level")))
    kept = object_types.join(chosen.select("dict").distinct(), "dict", "left_anti")
    return kept.select(*typed.columns).unionByName(typed)


def dictionary_replace(
    object_types: DataFrame, archive_lines: DataFrame, scan: DataFrame, manifest: DataFrame, sync_state: DataFrame, load_full: bool = False
):
    """Replace each dictionary shipped in region 0's pending deltas; advance region 0's watermark.

    With ``load_full``, a region 0 that was never loaded starts from the newest full
    release. Returns ``(object_types, new_sync_state)``.
    """
    plan = pending_changes(manifest, sync_state).where(F.col("region") == 0)
    if not load_full:
        plan = plan.where(F.col("archive") == "delta")
    out = replace_dictionaries(object_types, archive_lines, scan, plan)
    applied = plan.groupBy("region").agg(F.max("version_id").alias("applied"))
    return out, advance_watermarks(sync_state, applied)


def snapshot_rows(scan: DataFrame, typed: dict[str, DataFrame], manifest: DataFrame, sync_state: DataFrame):
    """Typed rows of never-synced regions from the newest local full release.

    Returns ``(rows_by_table, counts, version)``; ``counts`` is ``region, table, rows``.
    """
    version = newest_full_version(manifest)
    regions = sync_state.where((F.col("region") != 0) & F.col("version_sync").isNull()).select("region")
    recs = scan.where((F.col("archive") == "full") & (F.col("version_id") == F.lit(version)))
    recs = recs.join(F.broadcast(regions), "region", "left_semi").where(F.col("table").isin(*REGIONAL_TARGETS))
    recs = cut_lineage(recs.select("region", "table", "attrs"))  # parsed once for all tables
    counts = recs.groupBy("region", "table").agg(F.count(F.lit(1)).alias("rows"))
    return conform_regional(recs, typed), counts, version


def loaded_watermarks(sync_state: DataFrame, version) -> DataFrame:
    """Watermarks after a snapshot load: never-synced regions move to ``version``."""
    return sync_state.select(
        "region",
        F.when((F.col("region") != 0) & F.col("version_sync").isNull(), F.lit(version))
        .otherwise(F.col("version_sync"))
        .cast("bigint")
        .alias("version_sync"),
    )


# ---------------------------------------------------------------- audit of applied releases


def _row_sets(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, a digest of its distinct rows that does not depend on their order."""
    cells = [c for name in rows.columns if name not in keys for c in (F.col(name), F.col(name).isNull())]
    hashed = rows.select(*keys, *[F.xxhash64(F.lit(salt), *cells).cast("decimal(38,0)").alias(f"_h{salt}") for salt in (1, 2)]).distinct()
    return hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2"))


def compare_applied(typed: dict[str, DataFrame], scan: DataFrame, sync_state: DataFrame) -> DataFrame:
    """Every key that applied releases delivered, held against the stored registry.

    Only the newest release at or below the region's watermark counts for a key. Returns
    ``table, region, key, problem``: ``missing`` if no stored row has the key, ``different``
    if its rows aren't those delivered, else NULL.
    """
    applied = sync_state.where("region <> 0 and version_sync is not null")
    recs = scan.where((F.col("archive") == "delta") & F.col("table").isin(*REGIONAL_TARGETS)).join(F.broadcast(applied), "region")
    recs = recs.where(F.col("version_id") <= F.col("version_sync"))
    parts = []
    for name, delivered in conform_regional(recs, typed, keep=["version_id"]).items():
        columns, key = typed[name].columns, merge_key(name)
        keys = ["region", *key]
        delivered = latest_release_rows(delivered.dropna(subset=key), key, "version_id").select(*columns)
        stored = typed[name].join(delivered.select(*keys).distinct(), keys, "left_semi").select(*columns)
        both = _row_sets(delivered, keys).join(_row_sets(stored, keys).toDF(*keys, "_m", "_t1", "_t2"), keys, "left")
        same = (F.col("_n") == F.col("_m")) & (F.col("_s1") == F.col("_t1")) & (F.col("_s2") == F.col("_t2"))
        problem = F.when(F.col("_m").isNull(), "missing").when(~same, "different")
        table = F.col("kind") if "kind" in key else F.lit(name)
        parts.append(both.select(table.alias("table"), "region", F.col(key[-1]).alias("key"), problem.alias("problem")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def audit_summary(compared: DataFrame) -> DataFrame:
    """``table, region, n_keys, n_missing, n_different`` from ``compare_applied``."""
    return compared.groupBy("table", "region").agg(
        F.count(F.lit(1)).alias("n_keys"), F.count_if(F.col("problem") == "missing").alias("n_missing"), F.count_if(F.col("problem") == "different").alias("n_different")
    )
