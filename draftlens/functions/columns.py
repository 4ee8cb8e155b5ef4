"""Column functions: number parsing, rounding, honors, awards and addresses.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SITE = "https://stats.example.test"

# Text spellings that mean "not filled in yet" in the roster state.
MISSING_SPELLINGS = ["", "N/A", "NA", "NaN", "nan", "null", "NULL", "None"]

DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
FLOAT_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_RE = r"^[+-]?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode included (``trim`` removes only spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def decimal_to_long(c: Column) -> Column:
    """A decimal number's text truncated toward zero; anything else is NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double").cast("long"))


def decimal_to_double(c: Column) -> Column:
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def float_to_double(c: Column) -> Column:
    """Decimal or exponent notation; NaN, infinities and junk are NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(FLOAT_RE), t.try_cast("double"))


def cell_number(c: Column) -> Column:
    """A table cell's number: commas removed, decimal text truncated; else NULL."""
    t = F.regexp_replace(c, ",", "")
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double").cast("long"))


def cell_is_text(c: Column) -> Column:
    """A non-empty cell that is not a number (after removing commas)."""
    t = F.regexp_replace(c, ",", "")
    return F.coalesce((t != "") & ~t.rlike(DECIMAL_RE), F.lit(False))


def cell_integer(c: Column) -> Column:
    """Integer text after removing commas, else NULL."""
    t = F.regexp_replace(c, ",", "")
    return F.when(t.rlike(INTEGER_RE), t.try_cast("long"))


def text_flag(c: Column) -> Column:
    """'True' and 'False' (after trimming) as booleans; anything else NULL."""
    t = strip_ws(c)
    return F.when(t == "True", F.lit(True)).when(t == "False", F.lit(False))


def null_if_blank(c: Column) -> Column:
    """NULL for NULL, '' and 'N/A'; other text unchanged."""
    return F.when(~c.isin("", "N/A"), c)


def is_missing_text(c: Column, spellings=None) -> Column:
    """True when raw text is NULL or, trimmed, one of the missing spellings."""
    spellings = MISSING_SPELLINGS if spellings is None else spellings
    return c.isNull() | strip_ws(c).isin(*spellings)


def round2(x: Column) -> Column:
    """Round a double to two places from its exact binary value, ties to even."""
    return F.regexp_replace(F.format_number(x, 2), ",", "").cast("double")


def per_game(total: Column, games: Column) -> Column:
    """total / games to two places when games > 0; a NULL or 0 total gives 0."""
    return F.when(
        games > 0,
        F.when(F.coalesce(total, F.lit(0)) == 0, F.lit(0.0)).otherwise(
            round2(total.cast("double") / games.cast("double"))
        ),
    )


def first_number(text: Column, pattern: str) -> Column:
    """The first capture group of ``pattern`` as a long, or NULL without a match."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")).try_cast("long")


def honors_from_text(text: Column, pro_bowl: str = r"(\d+)[x\- ]+pro bowl",
                     all_pro: str = r"(\d+)[x\- ]+all-pro",
                     opoy_words=("opoy", "offensive player of the year")) -> dict:
    """Pro Bowls, All-Pros (default 0) and the OPOY flag from (lower-cased) honors text."""
    opoy = F.lit(False)
    for word in opoy_words:
        opoy = opoy | F.coalesce(text.contains(word), F.lit(False))
    return {
        "pro_bowls": F.coalesce(first_number(text, pro_bowl), F.lit(0).cast("long")),
        "all_pros": F.coalesce(first_number(text, all_pro), F.lit(0).cast("long")),
        "opoy": opoy,
    }


def count_occurrences(text: Column, literal: str) -> Column:
    """Non-overlapping occurrences of a literal substring; 0 for NULL."""
    n = (F.length(text) - F.length(F.replace(text, F.lit(literal), F.lit("")))) / len(literal)
    return F.coalesce(n.cast("long"), F.lit(0).cast("long"))


def awards_counts(awards: Column) -> dict:
    """Counts of PB, AP-1 plus AP-2, and whether OPoY occurs, case-sensitive."""
    return {
        "pro_bowls": count_occurrences(awards, "PB"),
        "all_pros": count_occurrences(awards, "AP-1") + count_occurrences(awards, "AP-2"),
        "opoy": F.coalesce(awards.contains("OPoY"), F.lit(False)),
    }


def player_url(player_id: Column, base: str = SITE) -> Column:
    """The player page address; NULL for an empty id."""
    return F.when(
        player_id != "",
        F.concat(F.lit(f"{base}/players/"), F.substring(player_id, 1, 1), F.lit("/"),
                 player_id, F.lit(".htm")),
    )


def draft_year_url(league: Column, year: Column, base: str = SITE) -> Column:
    return F.concat(F.lit(f"{base}/"), league, F.lit("/years/"), year.cast("string"),
                    F.lit("/draft.htm"))


def title_case(c: Column) -> Column:
    """Each run of letters starts upper-case and continues lower-case, like ``str.title``."""
    # Split into (non-letters, letter, letters) pieces and rebuild with the first letter upper-cased.
    pieces = F.regexp_extract_all(c, F.lit(r"(\P{L}*)(\p{L}+)|(\P{L}+)$"), 0)
    return F.array_join(
        F.transform(
            pieces,
            lambda p: F.concat(
                F.regexp_extract(p, r"^(\P{L}*)", 1),
                F.upper(F.substring(F.regexp_extract(p, r"(\p{L}+)$", 1), 1, 1)),
                F.lower(F.regexp_extract(p, r"^\P{L}*\p{L}(\p{L}*)$", 1)),
            ),
        ),
        "",
    )
