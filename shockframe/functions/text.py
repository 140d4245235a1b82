"""Tokenization and string checks for headline text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, octet_length, regexp_extract_all, replace

NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"
WORD_EDGE_PATTERN = r"[^\p{IsWhite_Space}\p{Punct}]"


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(NON_WHITESPACE_PATTERN)


def split_words(text: Column) -> Column:
    """Split text on Unicode whitespace, keeping punctuation."""
    return regexp_extract_all(text, lit(f"{NON_WHITESPACE_PATTERN}+"), 0)


def split_trimmed_words(text: Column) -> Column:
    """Split text into words, strip surrounding ASCII punctuation, and keep those with two or more characters."""
    return regexp_extract_all(
        text, lit(f"{WORD_EDGE_PATTERN}{NON_WHITESPACE_PATTERN}*{WORD_EDGE_PATTERN}"), 0
    )


def trim_punctuation(word: Column) -> Column:
    """Strip leading and trailing ASCII punctuation."""
    return btrim(word, lit(string.punctuation))


def has_lower_case(text: Column) -> Column:
    """Check whether the text contains a lowercase letter."""
    return text.rlike(r"\p{IsLowercase}")


def is_upper_case(text: Column) -> Column:
    """Check whether the text contains at least one uppercase letter and no lowercase letters."""
    return ~has_lower_case(text) & text.rlike(r"\p{IsUppercase}")


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character."""
    return octet_length(text) - octet_length(replace(text, lit(character)))
