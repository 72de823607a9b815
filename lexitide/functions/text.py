"""Column expressions for tokenizing raw text into lines and words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII separators U+001C to U+001F.
_SPACE = r"\s\x1c-\x1f"

CLEANING_MODES = ("punct", "letters")


def words(line: Column | str, mode: str = "punct") -> Column:
    """Tokenize a line into lowercase words, preserving order and duplicates. Null yields an empty array.

    ``punct`` mode removes the 32 ASCII punctuation characters; ``letters`` mode keeps only a-z and whitespace.
    Removed characters do not split words, so ``don't`` becomes ``dont``.
    """
    text = F.coalesce(line, F.lit(""))
    if mode == "punct":
        cleaned = F.lower(F.regexp_replace(text, r"\p{Punct}", ""))
    elif mode == "letters":
        cleaned = F.regexp_replace(F.lower(text), f"(?U)[^a-z{_SPACE}]+", "")
    else:
        raise ValueError(f"mode must be one of {CLEANING_MODES}, not {mode!r}")
    return F.regexp_extract_all(cleaned, F.lit(f"(?U)[^{_SPACE}]+"), 0)


def text_lines(text: Column | str) -> Column:
    """Split text into lines on LF, CR or CRLF."""
    return F.split(text, r"\r\n|[\r\n]")


def link_words(url: Column | str) -> Column:
    """Extract the distinct hyphen-separated words from the last path segment of a URL."""
    slug = F.substring_index(F.substring_index(url, "?", 1), "/", -1)
    return F.array_distinct(F.array_remove(F.split(slug, "-"), ""))
