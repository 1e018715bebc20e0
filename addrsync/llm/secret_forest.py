"""Credentials in texts: a wide pattern finds candidates, a random forest drops the false ones.

Everything runs on DataFrame functions and Spark's own forest. A candidate is judged by
its length, by how its characters follow each other, by how much of it everyday words
cover, by whether it looks like a path, and by the words next to it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrsync.llm.private_terms import find_spans

_NAMED = r"(?<=(?i:token|secret|passw|passwd|password|pwd|key|credential|credentials)[\"']?\x20?[=:]\x20?[\"']?)"
CANDIDATE = rf"(?<![A-Za-z0-9+/_.-])(?:(?=[A-Za-z+/_.-]{{0,200}}[0-9])[A-Za-z0-9+/_.-]{{12,}}+|{_NAMED}[A-Za-z0-9+/_.-]{{6,}}+)={{0,2}}"
"""Values with a digit and 12 characters, and any of 6 that are assigned to a telling name. They begin after the "="."""

NEAR_CHARS = 24
LABELLED_ROWS = 20_000
"""Labelled findings that the forest is fitted on: those with the smallest hash, if there are more."""

EVERYDAY = (
    "account admin and api app base build class client code com common config content core data date default demo dev doc document "
    "error example file for form get http id image index info item key lib line link list local log mail main master message model "
    "name net new node none null number object org page path port post private product project public read request response root "
    "sample secret server service session set site source start state static string system table test text the time token type "
    "update url user value version web with www"
).split()
"""Words of which identifiers, paths and placeholders are made."""

KEYWORD = r"(?i)(token|secret|passw|pwd|api.?key|credential|auth|private)"


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``first``, ``after``, ``value`` and the surroundings of every candidate, one row each."""
    text = F.col("text")
    spans = F.when(text.rlike("[0-9=:]"), find_spans(text, CANDIDATE))
    found = docs.select("doc_id", "text", F.explode(spans).alias("span"))
    begin = F.greatest(F.col("span.first") - NEAR_CHARS, F.lit(0))
    return found.select(
        "doc_id",
        "span.*",
        F.substring("text", begin + 1, F.col("span.first") - begin).alias("before"),
        F.substring("text", F.col("span.after") + 1, F.lit(NEAR_CHARS)).alias("behind"),
    )


def _changes(value: Column, one: str, other: str) -> Column:
    """Places where a character of one kind follows one of another kind, as a share."""
    return F.regexp_count(value, F.lit(f"(?<={one}){other}|(?<={other}){one}")) / F.char_length(value)


def candidate_traits(found: DataFrame) -> tuple[DataFrame, list[str]]:
    """``found`` with the numbers that the forest looks at, and their names."""
    value, size = F.col("value"), F.char_length("value")
    traits = {
        "length": size.cast("double"),
        "letter_digit": _changes(value, "[A-Za-z]", "[0-9]"),
        "case": _changes(value, "[a-z]", "[A-Z]"),
        "vowel": _changes(value, "[aeiou]", "[b-df-hj-np-tv-z]"),
        "digits": F.regexp_count(value, F.lit("[0-9]")) / size,
        "hex": F.regexp_count(value, F.lit("[0-9a-fA-F]")) / size,
        "kinds": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(64)),
        "everyday": 1 - F.char_length(F.regexp_replace(F.lower(value), "|".join(sorted(EVERYDAY, key=len, reverse=True)), "")) / size,
        "path_parts": F.regexp_count(value, F.lit("[/.]")).cast("double"),
        "keyword": F.col("before").rlike(KEYWORD).cast("double"),
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": F.col("behind").rlike("^[\"']").cast("double"),
        "words_before": F.regexp_count("before", F.lit(r"\p{L}+")).cast("double"),
    }
    return found.withColumns({f"trait_{k}": v for k, v in traits.items()}), [f"trait_{k}" for k in traits]


def find_secrets(docs: DataFrame, labelled: DataFrame, least: float = 0.5, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Find candidates in every text and judge them.

    ``labelled`` has ``value``, ``before``, ``behind`` (as ``find_candidates`` returns
    them) and ``is_secret``. Returns one row for each candidate: ``doc_id``, ``first``
    and ``after`` (characters, the end exclusive), ``value``, ``probability`` and
    ``is_secret``. Null and empty texts have no candidates; repeated rows give theirs
    again. Without labels of both kinds nothing can be judged, so every candidate is
    reported with a null probability.
    """
    known = labelled.filter("value is not null and is_secret is not null")
    known = known.orderBy(F.xxhash64("value", "before", "behind"), "value", "before", "behind", "is_secret").limit(labelled_rows)
    known, names = candidate_traits(known.withColumn("label", F.col("is_secret").cast("double")))
    candidates, _ = candidate_traits(find_candidates(docs))
    place = ("doc_id", "first", "after", "value")
    if known.select("label").distinct().count() < 2:
        return candidates.select(*place, F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret"))
    gather = VectorAssembler(inputCols=names, outputCol="traits", handleInvalid="keep")
    forest = RandomForestClassifier(featuresCol="traits", labelCol="label", numTrees=40, maxDepth=8, seed=7)
    model = forest.fit(gather.transform(known))
    judged = model.transform(gather.transform(candidates))
    probability = vector_to_array("probability")[1]
    return judged.select(*place, probability.alias("probability"), (probability >= least).alias("is_secret"))
