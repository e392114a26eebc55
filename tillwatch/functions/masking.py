"""PII masking expressions. Null and empty values pass through unless noted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    transform,
    when,
)

from tillwatch.functions.text import digits, is_non_empty, words

REDACTED = "***"


def hash_email(email: Column, salt: str) -> Column:
    """Return a pseudonymous join key: the first 16 hex digits of the salted SHA-256, or null for an empty email."""
    return when(
        is_non_empty(email), substring(sha2(concat(email, lit(salt)), 256), 1, 16)
    )


def mask_email(email: Column) -> Column:
    """Turn "maria.lind@shop.example" into "m***d@shop.example".

    A local part of one or two characters keeps only its first. Text that isn't `local@domain` stays.
    """
    local_part = substring_index(email, "@", 1)
    last_char = when(length(local_part) > 2, substring(local_part, -1, 1)).otherwise("")
    masked = concat(
        substring(local_part, 1, 1),
        lit(REDACTED),
        last_char,
        lit("@"),
        substring_index(email, "@", -1),
    )
    return when(email.rlike(r"\A[^@]+@[^@]*\z"), masked).otherwise(email)


def mask_phone(phone: Column) -> Column:
    """Keep the last four digits, as in "***-***-0142", or none if there are fewer."""
    phone_digits = digits(phone)
    last_four = when(
        length(phone_digits) >= 4, substring(phone_digits, -4, 4)
    ).otherwise("****")
    return when(is_non_empty(phone), concat(lit("***-***-"), last_four)).otherwise(
        phone
    )


def mask_name(name: Column) -> Column:
    """Mask all but the initial of each word: "Maria J Lind" becomes "M*** J L***"."""

    def mask_word(word: Column) -> Column:
        return when(
            length(word) > 1, concat(substring(word, 1, 1), lit(REDACTED))
        ).otherwise(word)

    return array_join(transform(words(name), mask_word), " ")


def mask_address(address: Column) -> Column:
    """Mask the first word, assumed to be the house number: "12 Mill Lane" becomes "*** Mill Lane"."""
    return regexp_replace(array_join(words(address), " "), r"\A[^ ]+", REDACTED)
