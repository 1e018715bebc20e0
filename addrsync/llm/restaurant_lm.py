"""Scores of texts under a hierarchical Pitman-Yor language model.

Every word has a restaurant of the words seen after it. All of them order new tables from
one parent, so a word unseen in one context is judged by how many contexts know it. How
many tables a word sits at in a context is sampled in rounds: each draws all of them
beside the totals of the round before, and predictions use the averages.

A pair of neighbours that was never seen has a probability that is one factor for the
context times one for the word. Every token of a text is a context once and a word once,
so a score is a sum over its tokens, plus what each pair seen in training adds.

Most pairs are seen once. A text learned from knows all its pairs, so one that is not
among the repeated ones was seen there alone, and what it adds follows from its two words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrsync.llm.components import maybe_member, membership_filter
from addrsync.llm.words import mix, text_bytes, text_chunks, word_hashes
from addrsync.session import Drafts, frees_shuffles

LISTED_WORDS, LISTED_PAIRS = 200_000, 2_000_000
"""Frequent words and pairs whose values every task gets; those of all others are joined."""

PAIR_BITS = 1 << 28
"""Size of the bitmaps that rule out joins of pairs; when they fill up, more pairs are joined."""

COUNTING_TURNS = 2
"""Pairs are counted in so many turns, each with its share of the shuffle files."""

ROUNDS, DRAWS = 3, 4
"""Rounds of sampling, and draws in each. The first round only settles the totals."""

STRENGTH = 1.0
END = np.uint64(0xE703_7ED1_A0B4_28DB)
"""Stands for the end of a text."""


def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, an end after each text, and each token's text."""
    words, _, _, first = word_hashes(*text_bytes(batch.column("text")))
    owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
    return np.insert(words, first[1:], END), np.insert(owner, first[1:], np.arange(batch.num_rows))


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Tables taken by the customers of each dish, who come in one by one; ``opening`` weighs a new table.

    Chance depends on each dish's own seed alone, so the outcome is the same however the dishes are dealt out.
    """
    tables = np.ones(len(customers), np.int64)
    waiting, one_by_one = np.arange(len(customers)), 100
    for seated in range(1, one_by_one):
        waiting = waiting[customers[waiting] > seated]
        if not len(waiting):
            break
        new = opening[waiting]
        chance = (mix(seeds[waiting] + np.uint64(seated)) >> np.uint64(11)) * 2.0**-53
        tables[waiting] += chance * (seated - discount * tables[waiting] + new) < new
    # New tables are rare and independent by now, so those of all later customers are drawn together.
    waiting = waiting[customers[waiting] > one_by_one]
    later = opening[waiting] * np.log(customers[waiting] / one_by_one)
    tables[waiting] += np.array([np.random.default_rng(s).poisson(x) for s, x in zip(seeds[waiting].tolist(), later.tolist(), strict=True)], np.int64)
    return np.minimum(tables, customers)


def discount_of(counts: np.ndarray, times: np.ndarray) -> float:
    """The usual estimate from how many dishes were served once and twice."""
    once, twice = times[counts == 1].sum(), times[counts == 2].sum()
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.95))


def histogram(table: DataFrame, column: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of counts, largest first, and how many rows have each."""
    found = table.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("times")).orderBy(F.desc("value")).toArrow()
    return found.column("value").to_numpy(), found.column("times").to_numpy()


def least_listed(counts: np.ndarray, times: np.ndarray, most: int) -> int:
    """The smallest count that no more than ``most`` rows reach."""
    fit = int((np.cumsum(times) <= most).sum())
    return int(counts[fit - 1]) if fit else int(counts.max(initial=0)) + 1


def pair_key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for two neighbours; ``PAIR_KEY`` is the same in SQL."""
    return ((context << np.uint64(21)) | (context >> np.uint64(43))) ^ word


PAIR_KEY = "(shiftleft(context, 21) | shiftrightunsigned(context, 43)) ^ word"


def pair_place(keys: np.ndarray) -> np.ndarray:
    """The bits that stand for pairs."""
    return (keys % np.uint64(PAIR_BITS)).astype(np.int64)


def look_up(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key is among the sorted ``keys``; -1 if it is not."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def beside(pairs: DataFrame, words: DataFrame, least: int, key: str, value: Column) -> DataFrame:
    """``pairs`` with a value of the word in column ``key``. Words seen ``least`` times go to every task, so none fills one."""
    frequent, rare = (words.filter(F.col("c") >= least), words.filter(F.col("c") < least))
    frequent, rare = (F.broadcast(frequent.select(F.col("word").alias(key), value)), rare.select(F.col("word").alias(key), value))
    return pairs.join(frequent, key).unionByName(pairs.join(frequent, key, "left_anti").join(rare, key))


def order_tables(drafts: Drafts, words: DataFrame, repeated: DataFrame, more: Column, discount: float, parent_tables: float, kinds: int) -> tuple[DataFrame, float, float]:
    """``words`` with their ``parent`` probability and the tables ``opened`` behind them; the parent's tables; an unseen word's probability.

    ``more`` are the tables of each repeated pair beyond its first.
    """
    dishes = repeated.select("word", more.alias("ordered"), F.lit(0).alias("opened"))
    extra = dishes.union(repeated.select("context", F.lit(0), more)).groupBy("word").agg(F.sum("ordered").alias("o"), F.sum("opened").alias("p"))
    totals = words.join(extra, "word", "left").select(
        "word", "c", (F.col("contexts") + F.coalesce("o", F.lit(0))).cast("double").alias("ordered"), (F.col("followers") + F.coalesce("p", F.lit(0))).cast("double").alias("opened")
    )
    opening = (STRENGTH + discount * parent_tables) / (kinds + 1)

    def seats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, ordered = (batch.column(c).to_numpy() for c in ("word", "ordered"))
            taken = seat(ordered, np.full(len(ordered), opening), discount, mix(word.view(np.uint64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(taken.astype(float))], names=[*batch.schema.names, "seats"])

    totals = drafts.write("word-tables", totals.mapInArrow(seats, "word long, c long, ordered double, opened double, seats double"))
    served, taken = totals.agg(F.coalesce(F.sum("ordered"), F.lit(0.0)), F.coalesce(F.sum("seats"), F.lit(0.0))).first()
    share = (STRENGTH + discount * taken) / (kinds + 1)
    parent = (F.col("ordered") - discount * F.col("seats") + share) / (STRENGTH + served)
    return totals.select("word", "c", "opened", parent.alias("parent")), taken, share / (STRENGTH + served)


def sample_tables(drafts: Drafts, repeated: DataFrame, discount: float, turn: int) -> DataFrame:
    """Draw the tables of every repeated pair anew: ``more`` has the last draw, ``kept`` the sum of all after the first round."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, n, more, kept, opened, parent = (batch.column(c).to_numpy() for c in ("context", "word", "n", "more", "kept", "opened", "parent"))
            opening = (STRENGTH + discount * (opened - 1 - more)) * parent
            seeds = mix(pair_key(context.view(np.uint64), word.view(np.uint64)))
            draws = [seat(n, opening, discount, mix(seeds + np.uint64(DRAWS * turn + k))) - 1 for k in range(DRAWS)]
            kept = kept + sum(draws) if turn else kept
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (context, word, n, draws[-1], kept))), names=["context", "word", "n", "more", "kept"])

    return drafts.write("pair-tables", repeated.mapInArrow(draw, "context long, word long, n long, more long, kept long"))


@frees_shuffles
def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text by a model learned from four fifths of them.

    Held out are rows whose ``doc_id``, written as text, has a crc32 of remainder 1 by 5.
    Returns one row for each row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``
    (words and one end), ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies) and ``score`` (this model), both log10 of
    the text's probability. A null or empty text is an end alone, and a null ``doc_id``
    is trained on. Repeated rows count as often as they come; other columns are ignored.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", held.alias("held_out"))
    train = docs.filter("not held_out").select("text")

    def neighbours(turn: int) -> DataFrame:
        """Counts of the training pairs whose turn it is."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_chunks(batches):
                word = tokens(batch)[0]
                context = np.r_[END, word[:-1]]
                keys = pair_key(context, word)
                mine = np.flatnonzero(keys % np.uint64(COUNTING_TURNS) == turn)
                _, at, n = np.unique(keys[mine], return_index=True, return_counts=True)
                at = mine[at]
                yield pa.RecordBatch.from_arrays([pa.array(context[at].view(np.int64)), pa.array(word[at].view(np.int64)), pa.array(n)], names=["context", "word", "n"])

        return train.mapInArrow(count, "context long, word long, n long").groupBy("context", "word").agg(F.sum("n").alias("n"))

    drafts = Drafts(docs.sparkSession)
    pairs = drafts.write("word-pairs", *map(neighbours, range(COUNTING_TURNS)))
    sides = pairs.select("word", F.col("n").alias("c"), F.lit(1).alias("contexts"), F.lit(0).alias("followers"))
    sides = sides.union(pairs.select("context", F.lit(0), F.lit(0), F.lit(1)))
    words = drafts.write("words", sides.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("c", "contexts", "followers"))))
    counts, times = histogram(words, "c")
    total, kinds, least_word = int((counts * times).sum()), int(times.sum()), least_listed(counts, times, LISTED_WORDS)
    base_total = np.log10(total + 0.5 * (kinds + 1))
    pair_counts = histogram(pairs, "n")
    least_pair, discount = least_listed(*pair_counts, LISTED_PAIRS), discount_of(*pair_counts)
    parent_discount = discount_of(*histogram(words, "contexts"))

    repeated = pairs.filter("n > 1").withColumns({"more": F.lit(0).cast("long"), "kept": F.lit(0).cast("long")})
    judged, parent_tables, unseen = order_tables(drafts, words, repeated, F.col("more"), parent_discount, kinds, kinds)
    for turn in range(ROUNDS):
        placed = beside(beside(repeated, judged, least_word, "context", F.col("opened")), judged, least_word, "word", F.col("parent"))
        repeated = sample_tables(drafts, placed, discount, turn)
        more = F.col("kept") / (DRAWS * (ROUNDS - 1)) if turn == ROUNDS - 1 else F.col("more")
        judged, parent_tables, unseen = order_tables(drafts, words, repeated, more, parent_discount, parent_tables, kinds)

    back_off = STRENGTH + discount * F.col("opened")
    word_logs = judged.select(F.col("word").alias("key"), F.log10(F.col("parent") * back_off / (STRENGTH + F.col("c"))).alias("log"), "c", back_off.alias("back_off"), "parent")

    def listed(logs: DataFrame, least: int) -> list[np.ndarray]:
        """The columns of frequent words or pairs, by key."""
        found = logs.filter(F.col("c") >= least).toArrow()
        order = np.argsort(found.column("key").to_numpy().view(np.uint64))
        return [column.to_numpy()[order] for column in found.columns]

    word_keys, word_log, word_count, word_back_off, word_parent = listed(word_logs, least_word)
    word_keys, word_base = word_keys.view(np.uint64), np.log10(word_count + 0.5) - base_total

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            word = tokens(batch)[0]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(pair_place(pair_key(np.r_[END, word[:-1]], word))))], names=["place"])

    held_places = membership_filter(docs.filter("held_out").select("text").mapInArrow(asked, "place long"), PAIR_BITS)

    def sought(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs seen once that need a join: one of their words is rare, or a text held out may have them."""
        for batch in batches:
            context, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("context", "word"))
            rare = (look_up(word_keys, context) < 0) | (look_up(word_keys, word) < 0)
            yield batch.filter(pa.array(rare | maybe_member(held_places, pair_place(pair_key(context, word)))))

    once = drafts.write("word-pairs", pairs.filter("n = 1").mapInArrow(sought, pairs.schema))
    tables = 1 + F.col("kept") / (DRAWS * (ROUNDS - 1))
    seen = once.withColumn("kept", F.lit(0).cast("long")).unionByName(repeated.drop("more"))
    seen = beside(beside(seen, judged, least_word, "context", back_off.alias("back_off")), judged, least_word, "word", F.col("parent"))
    gain = F.log10(1 + (F.col("n") - discount * tables) / F.col("back_off") / F.col("parent"))
    pair_logs = drafts.write("word-pairs", seen.select(F.expr(PAIR_KEY).alias("key"), gain.alias("log"), F.col("n").alias("c")))
    pair_keys, pair_log, _ = listed(pair_logs, least_pair)
    pair_keys = pair_keys.view(np.uint64)
    repeated_places = membership_filter(pair_logs.filter((F.col("c") > 1) & (F.col("c") < least_pair)).select(F.expr(f"key & {PAIR_BITS - 1}").alias("place")), PAIR_BITS)
    unseen_log = float(np.log10(unseen))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            (found, owner), texts = tokens(batch), batch.num_rows
            pair = pair_key(np.r_[END, found[:-1]], found)
            at, pair_at = look_up(word_keys, found), look_up(pair_keys, pair)
            context_at = np.r_[look_up(word_keys, np.array([END])), at[:-1]]
            known, joined = at >= 0, pair_at >= 0
            log, base, once = np.zeros(len(found)), np.zeros(len(found)), np.zeros(len(found))
            log[known], base[known] = word_log[at[known]], word_base[at[known]]
            log[joined] += pair_log[pair_at[joined]]
            learned = ~batch.column("held_out").to_numpy(zero_copy_only=False)[owner]
            plain = np.flatnonzero(learned & ~joined & known & (context_at >= 0))
            once[plain] = np.log10(1 + (1 - discount) / word_back_off[context_at[plain]] / word_parent[at[plain]])
            plain = plain[~maybe_member(repeated_places, pair_place(pair[plain]))]
            log[plain] += once[plain]
            joined[plain] = True
            row = batch.column("row").to_numpy()
            rest = int((~known).sum() + (~joined).sum())
            # A row for each text, then one for each word (1) and each pair (2) that needs a join; the first have keys that match no other.
            columns = {
                "key": np.r_[row ^ np.int64(0x5DEECE66D1234567), found[~known].view(np.int64), pair[~joined].view(np.int64)],
                "row": np.r_[row, row[owner[~known]], row[owner[~joined]]],
                "kind": np.repeat(np.arange(3), [texts, (~known).sum(), (~joined).sum()]),
                "tokens": np.r_[np.bincount(owner, minlength=texts), np.zeros(rest, np.int64)],
                "known": np.r_[np.bincount(owner, known, texts).astype(np.int64), np.zeros(rest, np.int64)],
                "base": np.r_[np.bincount(owner, base, texts), np.zeros(rest)],
                "log": np.r_[np.bincount(owner, log, texts), np.full((~known).sum(), unseen_log), once[~joined]],
            }
            none = pa.nulls(rest)
            about = [pa.concat_arrays([batch.column(c), none.cast(batch.column(c).type)]) for c in ("doc_id", "held_out")]
            yield pa.RecordBatch.from_arrays([*about, *map(pa.array, columns.values())], names=["doc_id", "held_out", *columns])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = docs.mapInArrow(score, f"doc_id {id_type}, held_out boolean, key long, row long, kind long, tokens long, known long, base double, log double")
    logs = word_logs.select("key", "log", "c").filter(F.col("c") < least_word).union(pair_logs.filter(F.col("c") < least_pair)).withColumnRenamed("log", "joined")
    word = F.col("kind") == 1
    return parts.join(logs, "key", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(word & F.col("c").isNotNull(), 1).otherwise(0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.sum(F.col("base") + F.when(word, F.log10(F.coalesce("c", F.lit(0)) + 0.5) - float(base_total)).otherwise(0)).alias("base_score"),
        F.sum(F.coalesce("joined", "log")).alias("score"),
    ).drop("row")
