"""Near-duplicate texts by a join of parity sketches on their word shingles.

Every shingle of a text flips one bit of a very long, sparse sketch. Two sketches differ
in at most as many bits as the shingle sets differ in members, and similar sets of known
size differ in few. So if a sketch is cut into more pieces than bits may differ, two
similar texts have an equal piece. Texts are joined on pieces, within bands of set size,
and every pair found that way is verified on the full sets. No pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrsync.llm.components import connected_components, maybe_member, membership_filter, place_of
from addrsync.llm.words import mix, shingle_hashes, text_bytes, text_chunks, word_hashes
from addrsync.session import cut_lineage, frees_shuffles

COMMON_SAMPLE = 16
COMMON_LEAST = 10
COMMON_MOST = 100_000
"""Shingles found in so many of one in ``COMMON_SAMPLE`` texts, and how many are listed, count as common.
Pieces leave them out where enough others remain. This steers the work; the result is the same with any list."""

PIECES = 1.3
"""Pieces of a sketch for each bit that may differ."""

SKETCH_BITS = 1024
"""Length of the short sketch kept for each text. It rules out most false pairs before their sets are read."""

MEMBER_BYTES = 6
"""Bytes of each shingle's hash that travel to the last comparison of two sets."""

U64 = np.uint64


def shingle_sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within it, and the index of each text's first one."""
    words, _, _, first = word_hashes(*text_bytes(batch.column("text")))
    hashes, owner = shingle_hashes(words, first, width)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(batch.num_rows + 1))


def set_digests(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums over each set, equal for equal sets."""
    sums = [np.concatenate([[U64(0)], np.cumsum(mix(hashes ^ U64(salt)))]) for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
    return tuple((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)


def short_sketches(hashes: np.ndarray, first: np.ndarray) -> list[bytes]:
    """A sketch of fixed length for each set: every member flips one bit."""
    texts = len(first) - 1
    flips = np.repeat(np.arange(texts), np.diff(first)) * SKETCH_BITS + (mix(hashes) % U64(SKETCH_BITS)).astype(np.int64)
    bits = np.bincount(flips, minlength=texts * SKETCH_BITS).astype(np.uint8) & 1
    packed = np.packbits(bits).tobytes()
    return [packed[i : i + SKETCH_BITS // 8] for i in range(0, len(packed), SKETCH_BITS // 8)]


def _piece_keys(hashes: np.ndarray, first: np.ndarray, common: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join keys of each text, with its index: pieces of its sketch (even keys), or single shingles where pieces are too few (odd).

    The last result is each key's place in the text's own order, which is the same for all texts.
    """
    sizes = np.diff(first)
    largest = sizes * 100 // percent
    band = np.frexp(np.maximum(sizes, 1).astype(float))[1]  # sizes from 2 ** (band - 1) to 2 ** band - 1
    crosses = np.flatnonzero((largest >= 1 << band) & (sizes > 0))
    text = np.concatenate([np.flatnonzero(sizes), crosses])
    bands = np.concatenate([band[sizes > 0], band[crosses] + 1])
    bits = (100 - percent) * (sizes[text] + np.minimum(largest[text], (1 << bands) - 1)) // (100 + percent)
    pieces = (PIECES * 2 * (100 - percent) * (1 << bands) / (100 + percent)).astype(np.int64) + 2

    is_common = np.zeros(len(hashes), dtype=bool)
    if len(common) and len(hashes):
        is_common = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
    item = np.repeat(np.arange(len(text)), sizes[text])
    at = np.arange(len(item)) - np.repeat(np.cumsum(sizes[text]) - sizes[text], sizes[text]) + first[:-1][text][item]
    rare = ~is_common[at]
    item_rare, flipped = item[rare], mix(hashes[at[rare]])
    piece = (flipped >> U64(32)).astype(np.int64) * pieces[item_rare] >> 32
    order = np.lexsort((piece, item_rare))
    item_rare, piece, flipped = item_rare[order], piece[order], flipped[order]
    starts = np.flatnonzero(np.r_[True, (item_rare[1:] != item_rare[:-1]) | (piece[1:] != piece[:-1])]) if len(piece) else np.zeros(0, int)
    owner = item_rare[starts]
    content = np.bitwise_xor.reduceat(flipped, starts) if len(starts) else flipped
    keys = mix(content + mix((bands[owner] << 40 | piece[starts]).astype(U64))) & ~U64(1)
    filled = np.bincount(owner, minlength=len(text))

    # Of pieces in a common order, so many from the front must hold an equal one.
    keys, owner, place = _front(owner, keys, np.zeros(len(keys), bool), bits + 1, len(text))
    scarce = np.flatnonzero(np.bincount(text, filled <= bits, len(sizes)) > 0)
    item = np.repeat(np.arange(len(scarce)), sizes[scarce])
    at = np.arange(len(item)) - np.repeat(np.cumsum(sizes[scarce]) - sizes[scarce], sizes[scarce]) + first[:-1][scarce][item]
    # A set similar to this one lacks at most so many of its members.
    lacking = (100 - percent) * sizes[scarce] // 100
    single = _front(item, mix(hashes[at] ^ U64(0x2545F4914F6CDD1D)) | U64(1), is_common[at], lacking + 1, len(scarce))
    return np.concatenate([keys, single[0]]), np.concatenate([text[owner], scarce[single[1]]]), np.concatenate([place, single[2]])


def _front(owner: np.ndarray, keys: np.ndarray, late: np.ndarray, most: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``most`` keys of each owner, those marked ``late`` after the others; with owner and place."""
    order = np.lexsort((keys, late, owner))
    owner, keys = owner[order], keys[order]
    begins = np.searchsorted(owner, np.arange(count))
    place = np.arange(len(owner)) - begins[owner] if len(owner) else np.zeros(0, np.int64)
    chosen = place < most[owner] if len(owner) else np.zeros(0, bool)
    return keys[chosen], owner[chosen], place[chosen]


def _common_shingles(docs: DataFrame, width: int) -> np.ndarray:
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(batch, width)[0].view(np.int64))], names=["shingle"])

    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(COMMON_SAMPLE)) == 0).select("text")
    counts = sample.mapInArrow(shingles, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
    rows = counts.filter(F.col("n") >= COMMON_LEAST).orderBy(F.desc("n"), "shingle").limit(COMMON_MOST).collect()
    return np.sort(np.array([r["shingle"] for r in rows], dtype=np.int64).view(U64))


def _members(docs: DataFrame, width: int) -> DataFrame:
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            hashes, first = shingle_sets(batch, width)
            columns = [batch.column("doc_id"), pa.array(np.diff(first)), *map(pa.array, set_digests(hashes, first))]
            columns.append(pa.array(short_sketches(hashes, first), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "d1", "d2", "sketch"])

    return docs.mapInArrow(digest, "doc_id long, n_shingles long, d1 long, d2 long, sketch binary")


def _piece_table(docs: DataFrame, width: int, percent: int, common: np.ndarray, chosen_ids: np.ndarray) -> DataFrame:
    """``key``, ``place``, ``size``, ``node``: the join keys of every distinct set.

    ``chosen_ids`` filters the document that stands for each set. By chance it lets some
    copies through, which costs a little work and changes nothing.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            batch = batch.filter(pa.array(maybe_member(chosen_ids, batch.column("place").to_numpy())))
            hashes, first = shingle_sets(batch, width)
            found, text, place = _piece_keys(hashes, first, common, percent)
            sizes, ids = np.diff(first).astype(np.int32), batch.column("doc_id").to_numpy()
            columns = [pa.array(x) for x in (found.view(np.int64), place.astype(np.int32), sizes[text], ids[text])]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "place", "size", "node"])

    return docs.filter("doc_id is not null").select("doc_id", "text", place_of("doc_id")).mapInArrow(keys, "key long, place int, size int, node long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, those whose key comes twice or more."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([held, batch] if held is not None else [batch]).combine_chunks().to_batches()[0]
        key = table.column("key").to_numpy()
        same = key[1:] == key[:-1]
        twice = np.r_[False, same] | np.r_[same, False]
        if held is not None and held_shared:
            twice[0] = True
        # The last row waits for the next batch, which may continue its key.
        held, held_shared = table.slice(len(key) - 1), bool(twice[-1])
        yield table.slice(0, len(key) - 1).filter(pa.array(twice[:-1]))
    if held is not None and held_shared:
        yield held


def _pairs(done: int, reach: int, percent: int):
    """For rows sorted by key and place: pairs of each row with the first ``reach`` of its key, if in other components.

    The first ``done`` of them have had their turn. If a key is the first that two texts share, all that comes
    before it differs. So a pair is left out where the places already tell of more differences than similar texts
    have; similar ones are still found at the first key they share. Texts with early places have little of their
    own, and stand for their group best. Where rows carry a ``sketch``, pairs whose sketches differ too much are left
    out as well.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("key", "node", "size", "component", "place")
        # The first rows of the key that the last batch ended with.
        lead = np.zeros((0, 5), dtype=np.int64)
        lead_sketches = np.zeros((0, SKETCH_BITS // 64), U64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in columns], 1)
            old = len(lead) if len(lead) and lead[0, 0] == rows[0, 0] else 0
            rows = np.concatenate([lead[:old], rows])
            sketched = "sketch" in batch.schema.names
            if sketched:
                sketches = np.concatenate([lead_sketches[:old], _sketch_words(batch.column("sketch"))])
            starts = np.flatnonzero(np.r_[True, rows[1:, 0] != rows[:-1, 0]])
            ends = np.r_[starts[1:], len(rows)]
            start = np.repeat(starts, ends - starts)
            turn = np.arange(len(rows)) - start
            found = [np.zeros((0, 2), dtype=np.int64)]
            for k in range(done, min(reach, int(turn.max()))):
                later = np.flatnonzero(turn > k)
                one, other = rows[start[later] + k], rows[later]
                alike = 100 * np.minimum(one[:, 2], other[:, 2]) >= percent * np.maximum(one[:, 2], other[:, 2])
                alike &= (one[:, 3] != other[:, 3]) & (later >= old)
                # A piece may differ between both texts at once; a shingle is lacking in one of them.
                after = np.abs(one[:, 2] - one[:, 4] - other[:, 2] + other[:, 4])
                differ = np.where(one[:, 0] & 1, one[:, 4] + other[:, 4] + after, np.maximum(one[:, 4], other[:, 4]))
                alike &= (100 + percent) * differ <= (100 - percent) * (one[:, 2] + other[:, 2])
                if sketched:
                    at = np.flatnonzero(alike)
                    alike[at] = _near(sketches[start[later[at]] + k], sketches[later[at]], one[at, 2] + other[at, 2], percent)
                found.append(np.sort(np.stack([one[alike, 1], other[alike, 1]], 1), axis=1))
            both = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0], pa.int64()), pa.array(both[:, 1], pa.int64())], names=["a", "b"])
            lead = rows[starts[-1] :][:reach]
            if sketched:
                lead_sketches = sketches[starts[-1] :][:reach]

    return pairs


def _sketch_words(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), U64).reshape(len(column), -1)


def _near(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches differ in no more bits than similar sets of these sizes (summed) have different members."""
    return (100 + percent) * np.bitwise_count(x ^ y).sum(1, dtype=np.int64) <= (100 - percent) * sizes


def _crowded(rows: DataFrame, members: DataFrame, reach: int) -> DataFrame:
    """The rows whose key has more than ``reach`` and one others and several components, each with its sketch."""
    counts = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    keys = counts.filter((F.col("n") > reach + 1) & (F.col("low") < F.col("high"))).select("key")
    sketches = members.select(F.col("doc_id").alias("node"), F.col("n_shingles").cast("int").alias("size"), "sketch")
    return rows.join(keys, "key").drop("component", "sketch").join(sketches, ["node", "size"])


def _close_sketches(members: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose short sketches differ in no more bits than the sets of similar texts may."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = _near(_sketch_words(batch.column("x")), _sketch_words(batch.column("y")), batch.column("n").to_numpy(), percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    known = members.select("doc_id", "n_shingles", "sketch")
    left = pairs.join(known.toDF("a", "na", "x"), "a")
    both = left.join(known.toDF("b", "nb", "y"), "b").select("a", "b", "x", "y", (F.col("na") + F.col("nb")).alias("n"))
    return both.mapInArrow(close, "a long, b long")


def _verified(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    wanted = membership_filter(pairs.select(F.explode(F.array("a", "b")).alias("id")).select(place_of("id")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            batch = batch.filter(pa.array(maybe_member(wanted, batch.column("place").to_numpy())))
            hashes, first = shingle_sets(batch, width)
            short = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :MEMBER_BYTES]
            data = [short[i:j].tobytes() for i, j in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(data, pa.binary())], names=["id", "members"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                short = np.frombuffer(x.as_py() + y.as_py(), np.uint8).reshape(-1, MEMBER_BYTES)
                both = np.zeros((len(short), 8), np.uint8)
                both[:, 8 - MEMBER_BYTES :] = short
                both = np.sort(both.view(">u8").ravel().astype(U64), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                alike.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    known = docs.filter("doc_id is not null").select("doc_id", "text", place_of("doc_id")).mapInArrow(sets, "id long, members binary")
    left = pairs.join(known.toDF("a", "set_a"), "a")
    return left.join(known.toDF("b", "set_b"), "b").select("a", "b", "set_a", "set_b").mapInArrow(verify, "a long, b long")


@frees_shuffles
def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles share at least ``percent`` % of their union.

    Returns one row for each row of ``docs``: ``doc_id``, ``n_shingles`` (size of its
    set) and ``component_id``, the smallest ``doc_id`` reachable over links. A text with
    fewer words is one shingle. Texts without words, and null ones, have an empty set and
    link with nothing. Rows with one ``doc_id`` count as one document; a null ``doc_id``
    has a null component. Other columns are ignored, and no rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    members = cut_lineage(_members(docs, width))
    classes = members.filter("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "d1", "d2").agg(F.min("doc_id").alias("b"))
    edges = members.join(classes, ["n_shingles", "d1", "d2"]).filter("doc_id > b").select(F.col("doc_id").alias("a"), "b")
    edges = cut_lineage(edges)
    chosen = membership_filter(classes.select(place_of("b")))
    pieces = _piece_table(docs, width, percent, _common_shingles(docs, width), chosen)
    pieces = pieces.repartition(F.col("key")).sortWithinPartitions("key").mapInArrow(_shared, pieces.schema)
    pieces = cut_lineage(pieces)
    components = edges.toDF("id", "component")
    # At first each text is only held against the nearest candidate, which joins most groups. Then come
    # the candidates left between groups, from ever more rows of a key, until every key is through.
    # Keys that are not through after the second turn are few, so their rows can carry sketches.
    for done, reach in [(0, 1), (0, 32), *((32**k, 32 ** (k + 1)) for k in range(1, 12))]:
        labels = components.withColumnRenamed("id", "node")
        labelled = pieces.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        if done:
            pieces = cut_lineage(_crowded(labelled, members, done))
            if pieces.isEmpty():
                break
            labelled = pieces.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
        ordered = labelled.repartition(F.col("key")).sortWithinPartitions("key", "place", "node")
        found = cut_lineage(ordered.mapInArrow(_pairs(done, reach, percent), "a long, b long").distinct())
        close = found if done else _close_sketches(members, found, percent)
        if reach == 1:
            close = close.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
        edges = edges.union(cut_lineage(_verified(docs, cut_lineage(close), width, percent)))
        components = connected_components(edges)
    result = members.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
