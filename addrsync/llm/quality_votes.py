"""Text quality by weak supervision: rules vote or abstain, and their accuracies are estimated.

Each rule looks at one trait of a text and votes good, votes bad or abstains. No rule
decides alone. Expectation-maximisation over how often the rules agree estimates how far
each vote can be trusted, and gives every text the probability that it is good.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from addrsync.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
REPEAT_WINDOW = 8

FUNCTION_WORDS = (
    "the of and to in is that for der die und das ist nicht mit von den le la les de et des un une est que el los en y por con"
).split()
"""Words that prose in English, German, French or Spanish can hardly do without."""

RULES = {
    "length": ("n_words >= 100", "n_words < 20"),
    "word_length": ("false", "word_chars < 2 * n_words or word_chars > 14 * n_words"),
    "symbols": ("false", "100 * n_symbols > 15 * n_words"),
    "repeated_words": ("false", "100 * n_repeat_words > 20 * n_words"),
    "repeated_lines": ("false", "10 * n_dup_lines > 3 * n_lines"),
    "capitals": ("false", "100 * n_capitals > 40 * word_chars"),
    "function_words": ("n_function_words >= 3", "n_function_words < 2 and n_words >= 40"),
    "distinct_words": ("10 * n_distinct_words >= 4 * n_words", "10 * n_distinct_words < 2 * n_words"),
}
"""For each rule, when it votes good and when it votes bad; otherwise it abstains."""

ITERATIONS = 25
BELIEF = 0.05
"""Weight of the first guess (a vote is right four times in five) beside the texts' own votes, as a share of them."""


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside runs of eight words that occur twice or more."""
    n = REPEAT_WINDOW

    def joined(step: int):
        """Hashes of runs twice as long, from those ``step`` words apart."""
        return lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - step), F.slice(h, 1 + step, F.size(h) - step), lambda a, b: F.xxhash64(a, b)
        )

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
        )
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-n).alias("last"))
        return F.aggregate(
            starts,
            start,
            lambda a, i: F.struct((a["words"] + F.least(F.lit(n), i - a["last"])).alias("words"), i.alias("last")),
            lambda a: a["words"],
        )

    def count(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs)).otherwise(0)

    runs = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        runs = let(runs, joined(step))
    return F.when(F.size(words) > n, let(runs, count)).otherwise(0)


def text_traits(docs: DataFrame) -> DataFrame:
    """Counts that the rules judge, one row for each row of ``docs``; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text")).withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    length = F.char_length("text")
    known = F.array(*map(F.lit, FUNCTION_WORDS))

    def found(pattern: str) -> Column:
        return length - F.char_length(F.regexp_replace("text", pattern, ""))

    counts = split.select(
        "doc_id",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        found(SYMBOLS).alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        found("[A-Z]+").alias("n_capitals"),
        let(F.array_distinct("words"), lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_intersect(x, known)).alias("known"))).alias("kinds"),
    )
    counts = counts.withColumns(
        {
            "n_lines": F.col("lines.n"),
            "n_dup_lines": F.col("lines.n") - F.col("lines.distinct"),
            "n_distinct_words": F.col("kinds.n"),
            "n_function_words": F.col("kinds.known"),
        }
    ).drop("lines", "kinds")
    return counts.select("doc_id", *(F.col(c).cast("long") for c in counts.columns if c != "doc_id"))


def estimate_votes(patterns: list[Row]) -> tuple[float, dict[str, dict[int, tuple[float, float]]]]:
    """The share of good texts, and for each rule and vote its probability given a good and a bad text.

    ``patterns`` has a vote (1, -1 or 0) for each rule and ``n``, the number of texts
    that got them; there are at most 3 ** 8 of them, however many texts.
    """
    share = 0.8
    start = {1: (0.6, 0.15), -1: (0.15, 0.6)}
    odds = {rule: dict(start) for rule in RULES}
    total = sum(row["n"] for row in patterns)
    belief = BELIEF * total
    for _ in range(ITERATIONS if total else 0):
        weights = {(rule, vote): math.log(p / q) for rule, votes in odds.items() for vote, (p, q) in votes.items()}
        prior = math.log(share / (1 - share))
        good, every = Counter(), Counter()
        for row in patterns:
            cast = [(rule, row[rule]) for rule in RULES if row[rule]]
            n = row["n"] / (1 + math.exp(-prior - sum(weights[vote] for vote in cast)))
            for vote in [None, *cast]:
                good[vote] += n
                every[vote] += row["n"]
        fair, poor = good[None] + belief, total - good[None] + belief
        share = fair / (fair + poor)
        for rule in RULES:
            for vote, (p, q) in start.items():
                g, n = good[rule, vote], every[rule, vote]
                odds[rule][vote] = (g + belief * p) / fair, (n - g + belief * q) / poor
    return share, odds


def posterior(share: float, odds: dict[str, dict[int, tuple[float, float]]]) -> Column:
    """Probability that a text is good, from its votes; an abstention says nothing."""
    total = F.lit(math.log(share / (1 - share)))
    for rule, votes in odds.items():
        weight = {vote: math.log(p / q) for vote, (p, q) in votes.items()}
        total = total + F.when(F.col(rule) == 1, weight[1]).when(F.col(rule) == -1, weight[-1]).otherwise(0.0)
    return 1 / (1 + F.exp(-total))


def judge_quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Judge every text by the rules' combined votes.

    Returns one row for each row of ``docs``: ``doc_id``, the counts of
    ``text_traits``, a vote for each rule, ``p_good`` and ``kept``. ``base_failed``
    texts (under 20 words, or over 30 % of the words repeated) are never kept; the
    others are if ``p_good`` is at least ``least``. Null and empty texts fail. Repeated
    rows are judged alike, other columns are ignored, and no rows give no rows.
    """
    traits = cut_lineage(text_traits(docs))
    votes = {rule: F.when(F.expr(good), 1).when(F.expr(bad), -1).otherwise(0) for rule, (good, bad) in RULES.items()}
    voted = traits.withColumns(votes)
    patterns = voted.groupBy(*RULES).agg(F.count("*").alias("n")).collect()
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return (
        voted.withColumn("p_good", posterior(*estimate_votes(patterns)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= least))
    )
