"""Text cleaning, tokenisation and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    trim,
    when,
)

# Cleaning removes links, then everything matching [^a-z0-9\s]. The character class is written out
# in full because the JVM matches a plain list of characters about five times faster than ranges.
LINK_PATTERN = r"http\S+"
SYMBOL_PATTERN = r"[^abcdefghijklmnopqrstuvwxyz0123456789 \t\n\x0B\f\r]"

# A token is a sequence of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Matches any character except Unicode whitespace and the four ASCII separator control characters.
VISIBLE_PATTERN = r"[^\p{IsWhite_Space}\x1C-\x1F]"

HASH_DIGITS = 16


def strip_links(text: Column) -> Column:
    """Remove each ``http`` and the non-whitespace characters that follow it, even inside a word."""
    return regexp_replace(text, LINK_PATTERN, "")


def strip_symbols(text: Column) -> Column:
    """Remove everything except lowercase ASCII letters, digits and ASCII whitespace."""
    return regexp_replace(text, SYMBOL_PATTERN, "")


def clean_text(text: Column) -> Column:
    """Lowercase, remove links and symbols, and trim spaces. Tabs, line breaks and interior spaces are preserved."""
    return trim(strip_symbols(strip_links(lower(text))))


def is_blank(text: Column) -> Column:
    """Return true for empty or whitespace-only text, and null for null input."""
    return ~text.rlike(VISIBLE_PATTERN)


def text_hash(text: Column) -> Column:
    """Return the truncated SHA-256 digest that is logged in place of the text."""
    return substring(sha2(text, 256), 1, HASH_DIGITS)


def tokens(text: Column) -> Column:
    """Split text into lowercase tokens, preserving their order."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def term_word_count(term: Column) -> Column:
    """Return 1 for a unigram and 2 for a bigram."""
    return when(term.contains(" "), 2).otherwise(1)
