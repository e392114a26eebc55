"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_SEPARATOR = r"[^\p{L}\p{N}]"


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty. Whitespace-only strings count as non-empty."""
    return text.isNotNull() & (text != "")


def lower_and_trim(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def digits(text: Column) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]", "")


def words(text: Column) -> Column:
    """Split the text on Unicode whitespace into an array of non-empty words."""
    return regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)


def title_case(text: Column) -> Column:
    """Capitalize each alphanumeric token: "o'ra-LEE" becomes "O'Ra-Lee".

    Spark's `initcap` only treats spaces as word boundaries. Most names are a single word and skip tokenization.
    """

    def capitalize(word: Column) -> Column:
        return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))

    def normalize_case(token: Column) -> Column:
        return when(token.rlike(_SEPARATOR), lower(token)).otherwise(capitalize(token))

    tokens = regexp_extract_all(text, lit(f"{_LETTER_OR_DIGIT}+|{_SEPARATOR}+"), 0)
    return when(
        text.rlike(_SEPARATOR), array_join(transform(tokens, normalize_case), "")
    ).otherwise(capitalize(text))


def parse_strict_date(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null for malformed or invalid dates.

    A plain cast would also accept "1990-5-3", surrounding whitespace and the year 0.
    """
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
