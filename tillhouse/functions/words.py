"""Linear-time tokenization and character n-gram extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_apostrophes(text: str) -> str:
    """Return SQL that replaces curly apostrophes with straight ones."""
    return f"replace({text}, '\N{RIGHT SINGLE QUOTATION MARK}', chr(39))"


def tokens(text: str) -> Column:
    """Tokenize text into maximal runs of letters and apostrophes, preserving case."""
    return F.expr(
        rf"regexp_extract_all({normalize_apostrophes(text)}, r'[\p{{L}}\x27]+', 0)"
    )


def lowercase_words(words: str) -> Column:
    """Lowercase an array of words, which must not contain spaces.

    Joining and splitting preserves whole-stage codegen, whereas ``transform`` falls back to interpreted execution.
    """
    return F.expr(
        f"if(size({words}) = 0, {words}, split(lower(array_join({words}, ' ')), ' '))"
    )


def mark_word_boundaries(text: str) -> str:
    """Return SQL for the lowercased runs of letters in a text, with one ``_`` before, between and after them."""
    return rf"regexp_replace(' ' || lower({text}) || ' ', r'\P{{L}}++', '_')"


def trigrams(text: str) -> Column:
    """Extract the character trigrams of each lowercased word, with ``_`` marking word boundaries."""
    return F.expr(
        f"regexp_extract_all({mark_word_boundaries(text)}, '(?=(.[^_].)).', 1)"
    )


def normalize_text(text: str) -> Column:
    """Lowercase and trim text, collapsing each run of whitespace to a single space."""
    return F.expr(rf"trim(regexp_replace(lower({text}), r'[ \t\r\n\xA0]+', ' '))")


def occurrences(text: str, character: str) -> str:
    """Return SQL that counts the occurrences of an ASCII character in a text."""
    return f"(octet_length({text}) - octet_length(replace({text}, '{character}')))"
