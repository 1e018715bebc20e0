"""Column expressions for type words, labels and search tokens.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that keep a short type word from gaining a final dot
# (a short word that already holds one of them is written as it is).
NO_DOT_MARKERS = ("-", ".", "парк", "край")

# Search weights by registry level, and their scores for ranking.
WEIGHT_A_LEVELS = (7, 8, 10)
WEIGHT_B_LEVELS = (11, 12)
WEIGHT_C_LEVELS = (5, 6, 9, 17)
WEIGHT_SCORES = {"A": 10, "B": 4, "C": 2, "D": 1}

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def short_word(shortname: Column) -> Column:
    """Abbreviated type word: a dot is appended unless a marker is present, then lower-cased.

    The markers are tested case-sensitively on the stored short name. NULL stays NULL.
    """
    has_marker = None
    for marker in NO_DOT_MARKERS:
        test = F.instr(shortname, marker) > 0
        has_marker = test if has_marker is None else (has_marker | test)
    return F.when(shortname.isNull(), F.lit(None)).when(has_marker, F.lower(shortname)).otherwise(
        F.lower(F.concat(shortname, F.lit(".")))
    )


def full_word(name: Column) -> Column:
    return F.lower(name)


def empty_to_null(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def join_words(*parts: Column) -> Column:
    """Join with single spaces, skipping NULL parts and keeping empty ones; '' becomes NULL."""
    return empty_to_null(F.concat_ws(" ", *parts))


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters and digits, in text order; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def weight_of_level(level: Column) -> Column:
    return (
        F.when(level.isin(*WEIGHT_A_LEVELS), F.lit("A"))
        .when(level.isin(*WEIGHT_B_LEVELS), F.lit("B"))
        .when(level.isin(*WEIGHT_C_LEVELS), F.lit("C"))
        .otherwise(F.lit("D"))
    )


def weight_score(weight: Column) -> Column:
    expr = None
    for w, s in WEIGHT_SCORES.items():
        expr = F.when(weight == w, F.lit(s)) if expr is None else expr.when(weight == w, F.lit(s))
    return expr.otherwise(F.lit(0)).cast("bigint")
