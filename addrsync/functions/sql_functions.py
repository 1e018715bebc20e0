"""The registry functions, callable from SQL.

Spark SQL functions cannot call themselves, so the recursive work is done once
by the DataFrame jobs and the functions look results up in temporary views:

* ``registry_address(objectid, address_format, word_style)`` -> string: the address
  in one of the nine formats and three word styles (true for abbreviated type words, false for
  full ones, NULL for none). A NULL format acts as 1; any other format is an error.
* ``registry_descendants(objectid)`` -> table(objectid): the object and all below it.
* ``registry_ancestors(objectid)`` -> table(objectid): the object and all above it.
* ``registry_has_ancestor(objectid, ancestor_id)`` -> boolean, from stored paths.
* ``registry_search_document(objectid)`` -> table(pos, token, weight).
* ``registry_short_word(text)`` -> string: the abbreviated type word rule.

The views are ``registry_objects``, ``registry_addresses``, ``registry_closure_down``,
``registry_closure_up``, ``registry_path_components`` and ``registry_search_tokens``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import address as A
from ..operators import hierarchy as H
from ..operators import search as Q
from ..session import cut_lineage


def register_sql_functions(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    r, h = tables["reestr_objects"], tables["adm_hierarchy"]
    # The chains are materialized; 27 texts an object take far more room than they do, so those are made when read.
    A.address_format_styles(tables).createOrReplaceTempView("registry_addresses")
    r.select("objectid", "levelid", "isactive").createOrReplaceTempView("registry_objects")

    active = H.active_registry(r).select("objectid")
    seeds = active.select(F.col("objectid").alias("seed"), "objectid")
    down = H.active_edges(h).select(F.col("parentobjid").alias("src"), F.col("objectid").alias("dst"))
    up = H.active_edges(h).where(F.col("parentobjid") > 0).select(F.col("objectid").alias("src"), F.col("parentobjid").alias("dst"))
    H.closure(seeds, down).createOrReplaceTempView("registry_closure_down")
    H.closure(seeds, up).createOrReplaceTempView("registry_closure_up")

    comps = h.select(
        "objectid", F.explode(F.slice(F.split("path", r"\."), 1, F.greatest(F.size(F.split("path", r"\.")) - 1, F.lit(0)))).alias("comp")
    ).distinct()
    comps.createOrReplaceTempView("registry_path_components")
    cut_lineage(Q.search_document(tables)).createOrReplaceTempView("registry_search_tokens")

    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION registry_address(oid BIGINT, address_format INT DEFAULT 1, word_style BOOLEAN DEFAULT true)
        RETURNS STRING
        RETURN SELECT first(a.address) FROM registry_addresses a
               WHERE a.objectid = oid AND a.abbr <=> word_style
                 AND a.fmt = CASE WHEN coalesce(address_format, 1) BETWEEN 1 AND 9 THEN coalesce(address_format, 1)
                                  ELSE CAST(raise_error(concat('unknown address format: ', address_format)) AS INT) END"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION registry_descendants(oid BIGINT)
        RETURNS TABLE (objectid BIGINT)
        RETURN SELECT c.objectid FROM registry_closure_down c WHERE c.seed = oid"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION registry_ancestors(oid BIGINT)
        RETURNS TABLE (objectid BIGINT)
        RETURN SELECT c.objectid FROM registry_closure_up c WHERE c.seed = oid"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION registry_has_ancestor(oid BIGINT, ancestor BIGINT)
        RETURNS BOOLEAN
        RETURN SELECT count(1) > 0 FROM registry_path_components p
               WHERE p.objectid = oid AND p.comp = CAST(ancestor AS STRING)"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION registry_search_document(oid BIGINT)
        RETURNS TABLE (pos INT, token STRING, weight STRING)
        RETURN SELECT s.pos, s.token, s.weight FROM registry_search_tokens s WHERE s.objectid = oid"""
    )
    spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION registry_short_word(s STRING)
        RETURNS STRING
        RETURN CASE WHEN s IS NULL THEN NULL
                    WHEN instr(s, '-') > 0 OR instr(s, '.') > 0 OR instr(s, 'парк') > 0 OR instr(s, 'край') > 0 THEN lower(s)
                    ELSE lower(concat(s, '.')) END"""
    )
