"""Release archives as tables.

A release archive holds one XML member per table and region:
``[<region>/]AS_<TABLE>_<yyyymmdd>_<uuid>.XML``. Members are read as lines, one
element per line (``archive_lines``: ``version_id, archive, member, line_no, line``).
Records are the elements that carry attributes; their attributes become a
``map<string,string>`` with XML entities decoded.

Everything here is built-in Spark expressions over the line table, so parsing
runs inside whole-stage code generation and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

# Members whose names contain any of these are never loaded: normative
# documents, the municipal hierarchy and the change history.
SKIPPED_MEMBER_PARTS = ("NORMATIVE_DOCS", "MUN_HIERARCHY", "CHANGE_HISTORY")
MEMBER_SUFFIX = ".XML"

ATTRIBUTE_PATTERN = r'([A-Za-z_][A-Za-z0-9_.:-]*)="([^"]*)"'
# XML entities decoded in attribute values; '&amp;' goes last so '&amp;quot;' stays '&quot;'.
XML_ENTITIES = (("&quot;", '"'), ("&lt;", "<"), ("&gt;", ">"), ("&apos;", "'"), ("&amp;", "&"))
BYTE_ORDER_MARK = "﻿"


def member_region(member: Column) -> Column:
    """Leading folder digits as an integer (``01`` gives 1); root members are region 0."""
    digits = F.regexp_extract(member, r"^(\d+)/", 1)
    return F.when(digits == "", F.lit(0)).otherwise(digits.cast("int")).cast("int")


def member_table(member: Column) -> Column:
    """Lower-cased text between ``AS_`` and the first ``_`` followed by a digit."""
    return F.lower(F.regexp_extract(member, r"AS_(.+?)_\d", 1))


def is_xml_member(member: Column) -> Column:
    return member.endswith(MEMBER_SUFFIX)


def is_kept_member(member: Column) -> Column:
    keep = is_xml_member(member)
    for part in SKIPPED_MEMBER_PARTS:
        keep = keep & (F.instr(member, part) == 0)
    return keep


MEMBER = ["version_id", "archive", "member"]


def repeated_members(archive_lines: DataFrame) -> DataFrame:
    """Members with a line number that comes more than once, found without reading any text.

    Line numbers are counted as bits, so a block of 32,768 lines is one small value before
    anything is shuffled.
    """
    blocks = archive_lines.groupBy(*MEMBER, F.bitmap_bucket_number("line_no").alias("_block"))
    bits = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("line_no")))
    return blocks.agg(F.count(F.lit(1)).alias("_lines"), bits.alias("_numbers")).where("_lines > _numbers").select(*MEMBER).distinct()


def distinct_lines(archive_lines: DataFrame) -> DataFrame:
    """One row per (version_id, archive, member, line_no): a member shipped twice counts once.

    Only the text of repeated members is shuffled.
    """
    repeated = cut_lineage(repeated_members(archive_lines))
    if repeated.isEmpty():
        return archive_lines
    once = archive_lines.join(repeated, MEMBER, "left_anti")
    return once.unionByName(archive_lines.join(repeated, MEMBER, "left_semi").dropDuplicates([*MEMBER, "line_no"]))


def archive_members(archive_lines: DataFrame) -> DataFrame:
    """Members the loader reads, with region and table parsed from their names."""
    m = archive_lines.select("version_id", "archive", "member").distinct().where(is_kept_member(F.col("member")))
    return m.select(
        "version_id", "archive", "member", member_region(F.col("member")).alias("region"), member_table(F.col("member")).alias("table")
    )


def decode_entities(value: Column) -> Column:
    for ent, ch in XML_ENTITIES:
        value = F.replace(value, F.lit(ent), F.lit(ch))
    return value


def line_attributes(line: Column) -> Column:
    """Attribute map of an element line; empty for tags without attributes."""
    names = F.regexp_extract_all(line, F.lit(ATTRIBUTE_PATTERN), 1)
    values = F.regexp_extract_all(line, F.lit(ATTRIBUTE_PATTERN), 2)
    return F.map_from_arrays(names, F.when(F.contains(line, F.lit("&")), F.transform(values, decode_entities)).otherwise(values))


def is_record_line(line: Column) -> Column:
    """An element line: not the prolog, not a closing tag."""
    return line.rlike(f"^{BYTE_ORDER_MARK}? *<(?![?/!])")


def records_from_lines(lines: DataFrame, keep: list[str]) -> DataFrame:
    """Rows with at least one attribute, as ``keep`` columns plus ``line_no, attrs``."""
    # Lines are chosen by their text: a filter on the parsed attributes would parse each line twice.
    records = lines.where(is_record_line(F.col("line")) & F.col("line").rlike(ATTRIBUTE_PATTERN))
    return records.select(*keep, "line_no", line_attributes(F.col("line")).alias("attrs"))


def archive_scan(archive_lines: DataFrame) -> DataFrame:
    """Every record of the kept members as an attribute map with its release, region and table."""
    lines = distinct_lines(archive_lines).where(is_kept_member(F.col("member")))
    lines = lines.withColumn("region", member_region(F.col("member"))).withColumn("table", member_table(F.col("member")))
    recs = records_from_lines(lines, ["version_id", "archive", "member", "region", "table"])
    return recs.select("version_id", "archive", "member", "region", "table", "line_no", "attrs")


def xml_records(spark, paths, row_tag: str, attributes: list[str], base_path: str | None = None) -> DataFrame:
    """Records of XML that is already unpacked, read with Spark's XML source.

    ``row_tag`` names the record element and ``attributes`` the attribute names to
    keep. The schema is given, so no value is re-typed by inference (``"007"``
    stays text), values keep their spaces, and entities are decoded by the XML
    parser. The reader splits large files, so no file passes through one task
    whole. Returns ``path, attrs`` (plus any partition columns found under
    ``base_path``) with absent attributes left out of the map.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType([StructField(f"_{a}", StringType(), True) for a in attributes])
    reader = (
        spark.read.format("xml")
        .option("rowTag", row_tag)
        .option("ignoreSurroundingSpaces", "false")
        .option("attributePrefix", "_")
    )
    if base_path:
        reader = reader.option("basePath", base_path)
    df = reader.schema(schema).load(paths)
    entries = F.array(*[F.struct(F.lit(a).alias("key"), F.col(f"_{a}").alias("value")) for a in attributes])
    present = F.filter(entries, lambda e: e["value"].isNotNull())
    extra = [c for c in df.columns if not c.startswith("_")]
    return df.select(F.input_file_name().alias("path"), *extra, F.map_from_entries(present).alias("attrs"))


ORDINAL_BLOCK = 100_000
"""Lines numbered together, so that a large member is not numbered by one task."""


def numbered_records(archive_lines: DataFrame) -> DataFrame:
    """The records of ``archive_scan`` with ``ordinal``, their place among the records of their member."""
    member = ["version_id", "archive", "member"]
    records = archive_scan(archive_lines).withColumn("_block", F.floor(F.col("line_no") / ORDINAL_BLOCK))
    blocks = records.groupBy(*member, "_block").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*member).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*member, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*member, "_block").orderBy("line_no"))
    numbered = records.join(blocks, [*member, "_block"]).withColumn("ordinal", F.col("_before") + place)
    return numbered.select("version_id", "member", "table", "ordinal", "attrs")


def archive_to_lines_frame(archive_lines: DataFrame) -> DataFrame:
    """Every XML member (no skip list) as region/table-tagged lines, exactly as stored."""
    lines = distinct_lines(archive_lines).where(is_xml_member(F.col("member")))
    return lines.select(
        member_region(F.col("member")).alias("region"),
        member_table(F.col("member")).alias("table"),
        "version_id",
        "archive",
        "member",
        "line_no",
        "line",
    )


def write_lines(lines: DataFrame, out_dir: str) -> None:
    """Write splittable text: one element per line, partitioned by region and table.

    Each file holds lines of one member in order; the line number and member are
    kept as a tab-separated prefix so the lines can be read back with their keys.
    Range partitioning on the full line key keeps lines in order and splits a hot
    region or table across tasks instead of sending it to one.
    """
    key = ["region", "table", "version_id", "archive", "member", "line_no"]
    out = lines.repartitionByRange(*key).sortWithinPartitions(*key)
    text = F.concat_ws("\t", F.col("version_id").cast("string"), "archive", "member", F.col("line_no").cast("string"), "line")
    out.select("region", "table", text.alias("value")).write.partitionBy("region", "table").text(out_dir)


def read_lines(spark, path: str) -> DataFrame:
    """Read lines written by ``write_lines`` back into the line table shape."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", 5)
    return raw.select(
        F.col("region").cast("int").alias("region"),
        F.col("table"),
        parts[0].cast("bigint").alias("version_id"),
        parts[1].alias("archive"),
        parts[2].alias("member"),
        parts[3].cast("bigint").alias("line_no"),
        parts[4].alias("line"),
    )
