"""Jobs over a stored registry: init, update, region changes, mart publishing.

Each job reads the store's tables, computes new partitions with the pure
operators, writes the typed tables first and the watermarks last, so a stopped
run is simply run again.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import marts as M
from ..operators import sync as S
from ..operators.address import full_address
from ..session import cut_lineage
from ..sources.archive import archive_members, archive_scan, member_region
from ..sources.store import REGIONAL, SCHEMA_TABLE, RegistryStore

MART_NAMES = ("mart_objects", "mart_places", "mart_houses", "mart_steads", "mart_apartments", "mart_rooms", "mart_carplaces")
TYPED = REGIONAL + ("object_types",)


class MartKeyViolation(RuntimeError):
    """A catalog or mart key repeats; nothing was published."""


def registry_init(store: RegistryStore, archive_lines: DataFrame, releases: DataFrame, sample_region: int) -> DataFrame:
    """Discover the schema from the newest full release's root and one region; create empty tables.

    Returns the discovered schema (``table, column, ordinal, type``).
    """
    manifest = S.release_manifest(releases)
    version = S.newest_full_version(manifest)
    schema = S.schema_discover(archive_scan(archive_lines), version, [0, sample_region])
    store.create(SCHEMA_TABLE, "`table` string, `column` string, `ordinal` int, `type` string")
    store.replace_whole(SCHEMA_TABLE, schema)
    for table, columns in store.discovered().items():
        store.create_discovered(table, columns)
    store.create("release_versions", "version_id bigint, export_date date, delta_url string, full_url string, "
                 "first_fetched_at timestamp, delta_file string, full_file string")
    store.create("sync_state", "region int, version_sync bigint")
    if store.table("sync_state").where("region = 0").isEmpty():
        store.append("sync_state", store.spark.createDataFrame([(0, None)], "region int, version_sync bigint"))
    return store.table(SCHEMA_TABLE)


def record_releases(store: RegistryStore, releases: DataFrame) -> DataFrame:
    """Append entries above the known maximum, note archives of known ones that arrived since; return the stored table."""
    manifest = S.release_manifest(releases)
    if not store.exists("release_versions"):
        store.create_like("release_versions", manifest)
    stored = store.table("release_versions")
    known = stored.agg(F.max("version_id")).first()[0] or 0
    arrived = manifest.select("version_id", F.col("delta_file").alias("_delta"), F.col("full_file").alias("_full"))
    updated = stored.join(arrived, "version_id", "left")
    updated = updated.withColumn("delta_file", F.coalesce("_delta", "delta_file")).withColumn("full_file", F.coalesce("_full", "full_file"))
    new = manifest.where(F.col("version_id") > F.lit(known))
    store.replace_whole("release_versions", updated.select(*stored.columns).unionByName(new))
    return store.table("release_versions")


def snapshot_load(store: RegistryStore, archive_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Load never-synced regions from the newest full release; watermarks after the tables."""
    state = store.table("sync_state")
    typed = store.tables(REGIONAL)
    # Here and below, lines are chosen by release or member before any text is looked at.
    newest = archive_lines.where((F.col("archive") == "full") & (F.col("version_id") == F.lit(S.newest_full_version(manifest))))
    rows, counts, version = S.snapshot_rows(archive_scan(newest), typed, manifest, state)
    counts = cut_lineage(counts)
    if version is None:
        return counts
    for name, df in rows.items():
        store.replace_regions(name, df)  # again after a stop: the same rows once
    store.replace_whole("sync_state", S.loaded_watermarks(state, version))
    return counts


def delta_replay(store: RegistryStore, archive_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Apply pending deltas of loaded regions; rewrite only changed region partitions."""
    state = store.table("sync_state")
    typed = store.tables(REGIONAL)
    oldest = state.where("region <> 0").agg(F.min("version_sync")).first()[0]
    later = archive_lines.where((F.col("archive") == "delta") & (F.col("version_id") > F.lit(oldest)))
    out, new_state, plan = S.delta_replay(typed, archive_scan(later), manifest, state)
    regions = S.changed_regions(plan)
    if regions:
        for name, df in out.items():
            store.replace_regions(name, df.where(F.col("region").isin(*regions)))
    store.replace_whole("sync_state", new_state)
    return store.table("houses")


def dictionary_replace(store: RegistryStore, archive_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    state = store.table("sync_state")
    archive_lines = archive_lines.where(member_region(F.col("member")) == 0)
    scan = archive_scan(archive_lines)
    dicts, new_state = S.dictionary_replace(store.table("object_types"), archive_lines, scan, manifest, state, load_full=True)
    store.replace_whole("object_types", dicts)
    store.replace_whole("sync_state", new_state)
    return store.table("object_types")


def registry_update(store: RegistryStore, archive_lines: DataFrame, releases: DataFrame, refresh_marts: bool = True) -> DataFrame:
    """One update run; returns the sync state afterwards.

    ``mart_state`` holds the watermarks that the marts were last built from. It changes
    only after a build, so marts that a stopped run left behind are built by the next.
    A registry made by ``registry_init`` keeps its discovered tables and has no marts.
    """
    if store.discovered():
        return discovered_update(store, archive_lines, releases)
    if refresh_marts and not store.exists("mart_state"):
        store.create_like("mart_state", store.table("sync_state"))
        store.replace_whole("mart_state", store.table("sync_state"))
    manifest = cut_lineage(record_releases(store, releases))
    snapshot_load(store, archive_lines, manifest)
    dictionary_replace(store, archive_lines, manifest)
    delta_replay(store, archive_lines, manifest)
    after = store.table("sync_state")
    if refresh_marts and store.exists("seed_catalog"):
        mart_refresh(store, store.table("mart_state"))
        store.replace_whole("mart_state", after)
    return after


def discovered_update(store: RegistryStore, archive_lines: DataFrame, releases: DataFrame) -> DataFrame:
    """One update run of a registry whose tables, types and keys come from the discovered schema.

    Never-loaded regions start from the newest local full release; then their deltas
    follow. Regional rows replace those with their key, root tables are replaced whole by
    the last release shipping them. Tables and attributes outside the schema are ignored.
    Watermarks are written last, so a stopped run is simply run again.
    """
    manifest = cut_lineage(record_releases(store, releases))
    state = store.table("sync_state")
    plan = cut_lineage(S.pending_changes(manifest, state))
    if plan.isEmpty():
        return state
    release = ["region", "version_id", "archive"]
    records = cut_lineage(archive_scan(archive_lines).join(F.broadcast(plan), release))
    shipped = archive_members(archive_lines).where("region = 0").join(F.broadcast(plan), release).groupBy("table").agg(F.max("seq").alias("seq"))
    last_shipped = {r["table"]: r["seq"] for r in shipped.collect()}  # one row for each table
    regions = [r for r in S.changed_regions(plan) if r != 0]
    loaded = [r["region"] for r in state.where("version_sync is not null").select("region").collect()]  # one row for each region
    for table, columns in store.discovered().items():
        rows = S.conform(records.where(F.col("table") == table), [("seq", "int"), *columns], {"seq": F.col("seq")})
        if ("region", "int") in columns:
            # What a stopped run left of a region that was never loaded is not its base.
            base = store.table(table).where(F.col("region").isin(*[r for r in regions if r in loaded]))
            new = S.replay(base, rows.where("region <> 0"), S.merge_key(table))
            store.replace_regions(table, new)
        elif table in last_shipped:
            store.replace_whole(table, rows.where(F.col("seq") == last_shipped[table]))
    applied = plan.groupBy("region").agg(F.max("version_id").alias("applied"))
    store.replace_whole("sync_state", S.advance_watermarks(state, applied))
    return store.table("sync_state")


def stored_records(store: RegistryStore) -> DataFrame:
    """Every record of a discovered registry: ``table, region, values``, its non-NULL columns as text."""
    parts = []
    for table, columns in store.discovered().items():
        cells = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").alias("value")) for c, _ in columns if c != "region"])
        region = F.col("region") if ("region", "int") in columns else F.lit(0)
        values = F.map_from_entries(F.filter(cells, lambda c: c["value"].isNotNull()))
        parts.append(store.table(table).select(F.lit(table).alias("table"), region.cast("int").alias("region"), values.alias("values")))
    return functools.reduce(DataFrame.unionByName, parts)


def archived_regions(archive_lines: DataFrame, manifest: DataFrame) -> list[int]:
    """Regions with a folder in the newest local full archive."""
    members = archive_members(archive_lines).where((F.col("archive") == "full") & (F.col("version_id") == S.newest_full_version(manifest)))
    return [r["region"] for r in members.where("region <> 0").select("region").distinct().orderBy("region").collect()]


def region_add(store: RegistryStore, region: int) -> DataFrame:
    """Empty partitions in every regional table and a NULL watermark; loads nothing."""
    store.add_region(region)
    state = store.table("sync_state")
    if state.where(F.col("region") == region).isEmpty():
        store.append("sync_state", store.spark.createDataFrame([(int(region), None)], "region int, version_sync bigint"))
    return store.table("sync_state")


def region_drop(store: RegistryStore, region: int) -> DataFrame:
    """Drop one region's partitions and its watermark; other regions are untouched."""
    store.drop_region(region)
    store.replace_whole("sync_state", store.table("sync_state").where(F.col("region") != region))
    return store.table("sync_state")


def build_marts(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Object mart (materialized first), the six marts derived from it, and key violations."""
    addresses = full_address(tables)
    objects = cut_lineage(M.mart_objects(tables, addresses))
    entity = {k: cut_lineage(v) for k, v in M.entity_marts(tables, objects).items()}
    violations = cut_lineage(M.mart_key_violations(tables, objects, entity))
    return objects, entity, violations


def mart_build(store: RegistryStore) -> DataFrame:
    """Build the seven marts and publish them whole, or fail and publish nothing."""
    tables = store.tables(TYPED + ("seed_catalog",))
    objects, entity, violations = build_marts(tables)
    if not violations.isEmpty():
        raise MartKeyViolation("repeated mart keys: " + ", ".join(str(r.asDict()) for r in violations.limit(20).collect()))
    for name, df in [("mart_objects", objects)] + list(entity.items()):
        if not store.exists(name):
            store.create_like(name, df)
        store.replace_whole(name, df, materialized=True)
    return store.table("mart_objects")


def mart_refresh(store: RegistryStore, state_before: DataFrame) -> DataFrame | None:
    """Rebuild the marts only if some region's watermark changed."""
    after = store.table("sync_state")
    a = after.select("region", F.col("version_sync").alias("a"))
    b = state_before.select("region", F.col("version_sync").alias("b"))
    diff = a.join(b, "region", "full_outer").where(~F.col("a").eqNullSafe(F.col("b")))
    if not diff.isEmpty():
        return mart_build(store)
    return store.table("mart_objects") if store.exists("mart_objects") else None


def load_audit(archive_lines: DataFrame, releases: DataFrame) -> DataFrame:
    manifest = S.release_manifest(releases)
    scan = archive_scan(archive_lines)
    schema = S.schema_discover(scan, S.newest_full_version(manifest))
    return S.load_audit(scan, archive_members(archive_lines), schema)
