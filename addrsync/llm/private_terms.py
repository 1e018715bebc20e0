"""Personal data in texts, and the terms beside it that give the person away.

Patterns find e-mail and IP addresses, card and phone numbers. A name or place that
keeps turning up beside the same address or number reveals it just as well. How much it
reveals is measured in bits, from how often the two occur together in the whole corpus.
Terms that reveal more than a set share of an entity's information are spans as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrsync.llm.quality_votes import let
from addrsync.session import cut_lineage

KINDS = ("email", "ip", "card", "phone", "term")
LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
"""Possessive forms, so that a long run of letters or digits is read only once. Cards are whole runs of 13 to 19 digits."""

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = r"\p{L}{3,}"
CONTEXT_CHARS = 60
"""Characters on either side of an entity whose words count as occurring with it. Terms are hidden beyond them too."""

BLOCK = 256
"""Spans handled together. Arrays grow by copying, so one for each block keeps a text with very many spans quick."""

MOST_BROADCAST = 100_000
"""Rows up to which a table of terms, or of the texts that hold them, is sent to every task instead of being joined by shuffles."""


def _blocks(values: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK)), lambda k: F.slice(values, k, BLOCK))


def _sent_if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.limit(MOST_BROADCAST + 1).count() <= MOST_BROADCAST else table


def find_spans(text: Column, pattern: str | Column) -> Column:
    """Every match of ``pattern``: its first character, the one after its last, and its value."""

    def place(parts: Column) -> Column:
        """The length of some gaps and matches in a row, and the matches' places in it."""
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,after:int,value:string>>").alias("spans"))

        def add(a: Column, x: Column) -> Column:
            first = a["at"] + F.char_length(x["gap"])
            after = first + F.char_length(x["value"])
            span = F.struct(first.alias("first"), after.alias("after"), x["value"].alias("value"))
            return F.struct(after.alias("at"), F.array_append(a["spans"], span).alias("spans"))

        return F.aggregate(parts, start, add)

    def starts(blocks: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

        def add(a: Column, b: Column) -> Column:
            return F.struct((a["at"] + b["at"]).alias("at"), F.array_append(a["starts"], a["at"]).alias("starts"))

        return F.aggregate(blocks, none, add, lambda a: a["starts"])

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["spans"], lambda s: F.struct((s["first"] + by).alias("first"), (s["after"] + by).alias("after"), s["value"].alias("value")))

    def pairs(values: Column) -> Column:
        return F.zip_with(F.slice(F.split(text, pattern), 1, F.size(values)), values, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))

    found = let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), pairs)
    placed = let(found, lambda p: F.transform(_blocks(p), place))
    return let(placed, lambda b: F.flatten(F.zip_with(b, starts(b), moved)))


def _valid(kind: str):
    """The test that a match of ``kind`` must pass."""

    def test(span: Column) -> Column:
        value = span["value"]
        digits = F.regexp_replace(value, "[^0-9]", "")
        if kind == "ip":
            return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
        if kind == "card":
            return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)
        return F.char_length(digits).between(9, 15) if kind == "phone" else F.lit(True)

    return test


def _spans_as(kinds, use) -> Column:
    """The spans of several kinds in one array, each as ``use(kind, span)``."""

    def each(kind: str) -> Column:
        return F.transform(kind, lambda s: use(F.lit(kind), s))

    return F.concat(*map(each, kinds))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and, per kind, the spans in each text; a null text has none."""
    hints = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    for kind, pattern in PATTERNS.items():
        hint = hints.get(kind, F.col("text").rlike("[0-9][0-9.\x20-]{6}"))
        spans = F.filter(find_spans(F.col("text"), pattern), _valid(kind))
        none = F.array().cast("array<struct<first:int,after:int,value:string>>")
        found = found.withColumn(kind, F.when(hint, spans).otherwise(none))
    return found


def _surroundings(text: Column, kind: str) -> Column:
    """Each entity of a kind with what stands up to one character more than the window on either side."""
    wide = CONTEXT_CHARS + 1

    def near(block: Column) -> Column:
        begin = F.greatest(block[0]["first"] - wide, F.lit(0))
        stretch = F.substring(text, begin + 1, F.element_at(block, -1)["after"] + wide - begin)

        def sides(own: Column, s: Column) -> Column:
            first = F.greatest(s["first"] - wide, F.lit(0))
            left, right = F.substring(own, first - begin + 1, s["first"] - first), F.substring(own, s["after"] - begin + 1, F.lit(wide))
            left = F.when(first > 0, F.regexp_replace(left, r"^\p{L}+", "")).otherwise(left)
            right = F.when(F.char_length(right) > CONTEXT_CHARS, F.regexp_replace(right, r"\p{L}+$", "")).otherwise(right)
            return F.struct(F.concat_ws(":", F.lit(kind), F.lower(s["value"])).alias("entity"), F.array(left, right).alias("sides"))

        return let(stretch, lambda own: F.transform(block, lambda s: sides(own, s)))

    return F.flatten(F.transform(F.filter(_blocks(F.col(kind)), lambda b: F.size(b) > 0), near))


def _mentions(found: DataFrame) -> DataFrame:
    """One row for each term on one side of an entity. A word that the edge of the window cuts is left out."""
    entities = F.concat(*(_surroundings(F.col("text"), kind) for kind in PATTERNS))
    near = found.filter(_any(PATTERNS)).select("text_key", F.explode(entities).alias("near"))
    sides = near.select("text_key", "near.entity", F.explode("near.sides").alias("side"))
    terms = F.regexp_extract_all("side", F.lit(rf"(?<![\p{{L}}\p{{N}}@._-]){TERM}(?![\p{{L}}\p{{N}}@_-])"), F.lit(0))
    return sides.select("text_key", "entity", F.xxhash64("side").alias("context"), F.explode(F.transform(terms, F.lower)).alias("term"))


def _words() -> Column:
    """A row for each different word of a text."""
    return F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")))


def disclosing_terms(docs: DataFrame, mentions: DataFrame, most: float, least_contexts: int) -> DataFrame:
    """Pairs of an entity and a term that reveals more than ``most`` of its information.

    An entity seen in a share p of all texts carries -log2 p bits. A term beside it
    reveals log2(p(both) / (p(term) p(entity))) of them. Copies of a text count once. Only pairs met in
    ``least_contexts`` different surroundings count, so copies of one passage prove nothing.
    """
    pairs = mentions.groupBy("entity", "term").agg(F.countDistinct("text_key").alias("both"), F.countDistinct("context").alias("contexts"))
    pairs = cut_lineage(pairs.filter(F.col("contexts") >= least_contexts))
    if pairs.isEmpty():
        return pairs.select("entity", "term")
    entities = mentions.select("entity", "text_key").distinct().groupBy("entity").agg(F.count("*").alias("with_entity"))
    total = docs.select(F.xxhash64("text")).distinct().count()

    def disclosed(with_term: str) -> Column:
        bits = F.log2(F.col("both") * F.lit(float(total)) / F.col(with_term) / F.col("with_entity"))
        return bits > most * F.log2(F.lit(float(total)) / F.col("with_entity"))

    # A term is in at least those texts that have it beside some entity. That alone rules out common words.
    beside = mentions.select("term", "text_key").distinct().groupBy("term").agg(F.count("*").alias("beside"))
    known = cut_lineage(pairs.join(entities, "entity").join(beside, "term").filter(disclosed("beside")))
    candidates = _sent_if_small(known.select("term").distinct())
    words = docs.select(F.xxhash64("text").alias("text_key"), _words().alias("term")).join(candidates, "term", "left_semi")
    texts = words.distinct().groupBy("term").agg(F.count("*").alias("with_term"))
    return known.join(texts, "term").filter(disclosed("with_term")).select("entity", "term")


def find_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``text_key`` and all places of the given terms, for every text that has any."""
    texts = docs.select("text", F.xxhash64("text").alias("text_key"))
    words = texts.select("text_key", _words().alias("term")).join(_sent_if_small(terms), "term")
    held = _sent_if_small(cut_lineage(words.groupBy("text_key").agg(F.array_sort(F.collect_set("term")).alias("held"))))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?iu:"), F.array_join("held", "|"), F.lit(r")(?!\p{L})"))
    return texts.join(held, "text_key").select("text_key", find_spans(F.col("text"), pattern).alias("term")).dropDuplicates(["text_key"])


def private_spans(docs: DataFrame, most: float = 0.8, least_contexts: int = 3) -> DataFrame:
    """Find personal data and the terms that disclose it, the latter wherever they stand in any text.

    Returns one row for each row of ``docs``: ``doc_id``, ``text_key`` (a hash of the
    text) and an array of spans for each of ``KINDS``, in characters, the end exclusive.
    Null and empty texts have none. Repeated rows get equal spans, other columns are
    ignored, and no rows give no rows.
    """
    found = find_personal_data(docs)
    spans = cut_lineage(found.select("doc_id", "text_key", *PATTERNS, F.when(_any(PATTERNS), F.col("text")).alias("text")))
    mentions = cut_lineage(_mentions(spans))
    terms = cut_lineage(disclosing_terms(docs, mentions, most, least_contexts).select("term").distinct())
    none = F.array().cast("array<struct<first:int,after:int,value:string>>")
    if terms.isEmpty():
        return spans.drop("text").withColumn("term", none)
    entities = _spans_as(PATTERNS, lambda kind, s: s)
    alone = F.filter("term", lambda t: ~F.exists(entities, lambda e: (e["first"] <= t["first"]) & (t["after"] <= e["after"])))
    return spans.drop("text").join(find_terms(docs, terms), "text_key", "left").withColumn("term", F.coalesce(alone, none))


def _any(kinds) -> Column:
    return sum((F.size(k) for k in kinds), F.lit(0)) > 0


def span_list(kinds) -> Column:
    """Spans as text: kind:first:after, by kind and then by place, joined by commas."""
    return F.array_join(_spans_as(kinds, lambda kind, s: F.concat_ws(":", kind, s["first"].cast("string"), s["after"].cast("string"))), ",")


def sanitise(docs: DataFrame, most: float = 0.8, least_contexts: int = 3) -> DataFrame:
    """``docs`` with every span of ``private_spans`` replaced by its kind in brackets.

    All columns and rows stay; a text without spans, or null, stays as it is.
    """
    spans = private_spans(docs, most, least_contexts).filter(_any(KINDS))
    placed = F.array_sort(_spans_as(KINDS, lambda kind, s: F.struct(s["first"], s["after"], kind.alias("kind"))))
    spans = spans.select("text_key", placed.alias("private_spans")).dropDuplicates(["text_key"])

    def rebuild(text: Column, spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

        def add_block(a: Column, block: Column) -> Column:
            last = F.greatest(a["at"], F.array_max(F.transform(block, lambda s: s["after"])))
            own = let(F.substring(text, a["at"] + 1, last - a["at"]), lambda t: F.aggregate(block, start, add(t, a["at"]), lambda b: F.array_join(b["parts"], "")))
            return F.struct(last.alias("at"), F.array_append(a["parts"], own).alias("parts"))

        def add(stretch: Column, begin: Column):
            def next_span(a: Column, s: Column) -> Column:
                first, after = s["first"] - begin, s["after"] - begin
                gap = F.substring(stretch, a["at"] + 1, F.greatest(first - a["at"], F.lit(0)))
                label = F.when(first >= a["at"], F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
                return F.struct(F.greatest(a["at"], after).alias("at"), F.concat(a["parts"], F.array(gap, label)).alias("parts"))

            return next_span

        def rest(a: Column) -> Column:
            return F.concat(F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.char_length(text)))

        return F.aggregate(_blocks(spans), start, add_block, rest)

    keyed = docs.withColumn("private_key", F.xxhash64("text")).join(spans, F.col("private_key") == F.col("text_key"), "left")
    text = F.when(F.col("private_spans").isNull(), F.col("text")).otherwise(rebuild(F.col("text"), F.col("private_spans")))
    return keyed.withColumn("text", text).select(*(F.col(f"`{c}`") for c in docs.columns))
