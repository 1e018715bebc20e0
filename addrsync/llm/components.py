"""Connected components and bounded membership filters over tables of ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from addrsync.session import cut_lineage

FILTER_BITS = 1 << 26
_PAGE_BITS = 32768
"""Bits in one result of ``bitmap_construct_agg``."""


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``edges`` (a, b).

    Every id takes the smallest id among its neighbours, and edges move to those, until
    all of them are stars. Minima are combined before each shuffle, so a centre with very
    many neighbours does not weigh on one task.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, before = _cut(links)
    while True:
        # Larger neighbours of each id go to its smallest neighbour.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then each id and its smaller neighbours go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links, now = _cut(small.union(least).distinct())
        if now == before:
            return links.union(links.select("b", "b").distinct()).toDF("id", "component")
        before = now


def _cut(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The written table and a digest of its rows, taken on the way."""
    seen = Observation()
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest")
    return cut_lineage(links.observe(seen, F.count("*").alias("rows"), digest)), (seen.get["rows"], seen.get["digest"])


def membership_filter(places: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of ``size`` bits with the bits ``place`` set; values that share a bit are not told apart."""
    pages = places.select((F.col("place") + 1).alias("place")).groupBy(F.bitmap_bucket_number("place").alias("page"))
    bits = np.zeros(size // 8 + _PAGE_BITS // 8, dtype=np.uint8)
    for row in pages.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect():
        at = (row["page"] - 1) * _PAGE_BITS // 8
        bits[at : at + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def place_of(column: str):
    """The bit that stands for an id."""
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(FILTER_BITS)).alias("place")


def maybe_member(bits: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which places are set."""
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
