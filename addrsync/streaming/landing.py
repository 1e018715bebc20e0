"""Streaming ingest and streaming sync of release lines as they land.

Both jobs read the landing line table (``version_id, archive, member, line_no,
line, landed_at``) as a stream and do their work in ``foreachBatch``:

* ``start_landing_ingest`` appends the records of new lines to a raw record
  table. A micro-batch first drops keys already stored; it looks only at the
  (release, archive) partitions the batch touches, so the check costs the size of
  those releases, not of the whole table. A batch replayed after a failure finds
  its rows present and adds nothing, so restarts never duplicate a record.
* ``start_delta_sync`` keeps landed lines, then for each region reaches the end of
  the longest run of its pending releases (in version order) whose members have
  fully landed, and writes the watermarks after the tables. A release that lands
  early waits for the releases before it. A member may also land after its release
  was applied. So a region's tables are always worked out from their rows before
  the stream's first change and all lines landed since, which gives the same rows
  for any order of arrival and any restart.

Progress lives in the stream checkpoint plus the tables themselves, which is
what makes both jobs safe to stop and restart at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..operators import sync as S
from ..session import cut_lineage
from ..sources.archive import archive_members, archive_scan, distinct_lines, is_xml_member
from ..sources.store import REGIONAL, RegistryStore

LINE_SCHEMA = StructType(
    [
        StructField("version_id", LongType()),
        StructField("archive", StringType()),
        StructField("member", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("landed_at", TimestampType()),
    ]
)
LINE_KEY = ["version_id", "archive", "member", "line_no"]
RAW_RECORD_DDL = "member string, region int, table string, line_no bigint, attrs map<string,string>, version_id bigint, archive string"


def read_landing(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines as a stream: a folder of Parquet files, or one Parquet file.

    The file source watches folders; a single file is watched through a glob that
    matches only its own name.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if path.endswith(".parquet"):
        path = f"{path[:-1]}[{path[-1]}]"
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _new_rows(batch: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet stored, scanning only the touched releases."""
    touched = [(r["version_id"], r["archive"]) for r in batch.select("version_id", "archive").distinct().collect()]
    if not touched:
        return batch.limit(0)
    cond = None
    for v, a in touched:  # bounded by the releases in one micro-batch
        c = (F.col("version_id") == v) & (F.col("archive") == a)
        cond = c if cond is None else (cond | c)
    present = stored.where(cond).select(*key)
    return batch.join(present, key, "left_anti")


def append_records(batch: DataFrame, store: RegistryStore, table: str = "raw_records") -> None:
    """Append the records of a batch of lines, skipping keys already stored."""
    recs = archive_scan(batch)
    store.create(table, RAW_RECORD_DDL, ("version_id", "archive"))
    stored = store.table(table)
    new = cut_lineage(_new_rows(recs, stored, LINE_KEY))
    new.select(*stored.columns).write.insertInto(store.name(table))


def start_landing_ingest(lines: DataFrame, store: RegistryStore, checkpoint: str, table: str = "raw_records", available_now: bool = True):
    """Stream landed lines into the raw record table; returns the StreamingQuery."""
    w = lines.writeStream.foreachBatch(lambda df, _id: append_records(df, store, table)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def raw_records(store: RegistryStore, table: str = "raw_records") -> DataFrame:
    return store.table(table).select("version_id", "archive", "member", "region", "table", "line_no", "attrs")


# ---------------------------------------------------------------- streaming sync


def keep_lines(batch: DataFrame, store: RegistryStore, table: str = "landed_lines") -> None:
    store.create(table, LINE_SCHEMA.toDDL(), ("version_id", "archive"))
    stored = store.table(table)
    new = cut_lineage(_new_rows(distinct_lines(batch), stored, LINE_KEY))
    new.select(*stored.columns).write.insertInto(store.name(table))


def complete_releases(lines: DataFrame) -> DataFrame:
    """Delta releases whose every landed XML member has all its lines up to its closing tag."""
    m = lines.where(is_xml_member(F.col("member"))).groupBy("version_id", "archive", "member").agg(
        F.count_distinct("line_no").alias("n"),
        F.max("line_no").alias("last"),
        F.max_by("line", "line_no").alias("last_line"),
    )
    closed = F.col("last_line").startswith("</") | F.col("last_line").rlike(r"/>\s*$")
    m = m.withColumn("ok", (F.col("n") == F.col("last")) & closed)
    return m.groupBy("version_id", "archive").agg(F.bool_and("ok").alias("ready")).where("ready").select("version_id", "archive")


def ready_plan(manifest: DataFrame, state: DataFrame, ready: DataFrame) -> DataFrame:
    """Per region, the pending delta rows up to (not including) the first release not yet ready."""
    plan = S.pending_changes(manifest, state).where(F.col("archive") == "delta")
    plan = plan.join(state.where(F.col("version_sync").isNotNull()).select("region"), "region", "left_semi")
    r = ready.where(F.col("archive") == "delta").select("version_id", F.lit(True).alias("is_ready"))
    p = plan.join(F.broadcast(r), "version_id", "left")
    stop = p.where(F.col("is_ready").isNull()).groupBy("region").agg(F.min("seq").alias("stop"))
    return p.join(stop, "region", "left").where(F.col("stop").isNull() | (F.col("seq") < F.col("stop"))).select(
        "region", "version_id", "archive", "seq"
    )


def keep_start(store: RegistryStore, regions: list[int]) -> DataFrame:
    """Copy the rows and watermarks of ``regions`` before their first change; returns all kept watermarks.

    The watermark is written last. A region without one is copied again, and has not changed yet.
    """
    store.create("start_state", "region int, version_sync bigint")
    known = {r["region"] for r in store.table("start_state").select("region").collect()}  # one row for each region
    new = [r for r in regions if r not in known]
    if new:
        for name in REGIONAL:
            store.copy_regions(name, f"start_{name}", new)
        store.append("start_state", store.table("sync_state").where(F.col("region").isin(*new)))
    return store.table("start_state")


def apply_landed(store: RegistryStore, manifest: DataFrame, landed: DataFrame, table: str = "landed_lines") -> DataFrame:
    """Bring every region up to date that has a newly complete release or late lines in ``landed``.

    Tables are written first and watermarks last. Returns the releases newly applied.
    """
    lines = store.table(table).where(F.col("archive") == "delta")
    state = cut_lineage(store.table("sync_state"))
    plan = cut_lineage(ready_plan(manifest, state, complete_releases(lines)))
    start = keep_start(store, S.changed_regions(plan))
    reached = S.advance_watermarks(state, plan.groupBy("region").agg(F.max("version_id").alias("applied")))
    covered = S.pending_changes(manifest, start).join(reached, "region").where(F.col("version_id") <= F.col("version_sync"))
    covered = cut_lineage(covered.select("region", "version_id", "archive", "seq"))
    late = archive_members(landed).join(covered, ["region", "version_id", "archive"], "left_semi")
    regions = S.changed_regions(plan.select("region").union(late.select("region")))
    if not regions:
        return plan
    covered = covered.where(F.col("region").isin(*regions))
    versions = [r["version_id"] for r in covered.select("version_id").distinct().collect()]  # one row for each release
    lines = lines.where(F.col("version_id").isin(*versions))
    scan = archive_scan(lines)
    if regional := [r for r in regions if r != 0]:
        typed = store.tables(REGIONAL)
        recs = cut_lineage(scan.join(F.broadcast(covered.where("region != 0")), ["region", "version_id", "archive"]))
        shipped = {S.REGIONAL_TARGETS.get(r["table"]) for r in recs.select("table").distinct().collect()}  # one row for each table
        for name, rows in S.conform_regional(recs, typed, keep=["seq"]).items():
            if name not in shipped:
                continue
            before = store.table(f"start_{name}").where(F.col("region").isin(*regional))
            store.replace_regions(name, S.replay(before, cut_lineage(rows), S.merge_key(name)))
    if 0 in regions:
        dicts = S.replace_dictionaries(store.table("object_types"), lines, scan, covered.where("region = 0"))
        store.replace_whole("object_types", dicts)
    store.replace_whole("sync_state", reached)
    return plan


def start_delta_sync(lines: DataFrame, store: RegistryStore, manifest: DataFrame, checkpoint: str, available_now: bool = True):
    """Stream landed lines and apply releases as they become complete; returns the StreamingQuery."""
    manifest = cut_lineage(manifest)

    def batch(df, _id):
        keep_lines(df, store)
        apply_landed(store, manifest, df)

    w = lines.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()
