"""Text cleaning and tokenization, using the Unicode definitions of letters, numbers and whitespace."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from marlstone.functions.scalars import matches

# Placeholder for a null text or category.
MISSING = "Missing"

# Minimal stop word list for text that is preprocessed without a lexicon.
BASIC_STOP_WORDS = ("a", "an", "the", "this", "that", "is", "it", "to", "and")

_SPACE = r"\p{IsWhite_Space}"
_WORD = r"[\p{L}\p{N}_]"
_ASCII_PUNCTUATION = r"\p{Punct}"


def fill_missing_text(text: Column | str) -> Column:
    """Replace null text with 'Missing'."""
    return F.coalesce(text, F.lit(MISSING))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including the tabs and line breaks that ``trim`` would leave."""
    return F.regexp_replace(text, rf"\A{_SPACE}+|(?<!{_SPACE}){_SPACE}++\z", "")


def remove_tags(text: Column, across_lines: bool) -> Column:
    """Remove each span from '<' to the next '>'.

    An unclosed '<' is also matched and then restored, which keeps the runtime linear on text with many of them.
    """
    tag_char = "[^>]" if across_lines else r"[^>\n]"
    return F.regexp_replace(text, f"<{tag_char}*+>|(<{tag_char}*+)", "$1")


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and remove markup. Null is treated as 'Missing'."""
    return remove_tags(F.lower(fill_missing_text(text)), across_lines=True)


def clean(text: Column | str) -> Column:
    """Lowercase and strip the text, remove single-line tags and ASCII punctuation, and collapse whitespace.

    Punctuation is replaced with a space after stripping, so the result can have a leading or trailing space.
    """
    untagged = remove_tags(strip(F.lower(text)), across_lines=False)
    return F.regexp_replace(untagged, f"[{_ASCII_PUNCTUATION}{_SPACE}]+", " ")


def _find_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def terms(text: Column | str) -> Column:
    """Extract lowercased tokens of two or more letters, numbers or underscores. Null yields an empty array."""
    return _find_all(F.lower(F.coalesce(text, F.lit(""))), _WORD + "{2,}")


def words(text: Column, shortest: int) -> Column:
    """Extract tokens of at least ``shortest`` letters, numbers or underscores, excluding purely numeric tokens."""
    return _find_all(
        text, rf"(?<!{_WORD})(?!\p{{N}}++(?!{_WORD})){_WORD}{{{shortest},}}"
    )


def tokenize_words_and_symbols(text: Column) -> Column:
    """Tokenize into runs of letters, numbers and underscores, plus one token per other non-whitespace code point."""
    return _find_all(text, f"{_WORD}+|[^{_SPACE}]")


def without(tokens: Column, excluded: Collection[str]) -> Column:
    """Filter out the tokens in ``excluded``, preserving order and duplicates."""
    return (
        F.filter(tokens, lambda token: ~token.isin(*excluded)) if excluded else tokens
    )


def extract_content_words(cleaned_text: Column | str) -> Column:
    """Split cleaned text into words and remove the basic stop words."""
    return without(F.split(cleaned_text, " "), ("", *BASIC_STOP_WORDS))


def is_alphabetic(word: Column) -> Column:
    """Check whether the word is non-empty and contains only letters."""
    return matches(word, r"\p{L}+")
