"""Text and tag expressions.

Tokenizing lower-cases the text (Unicode lower case), deletes every character
that is not an ASCII letter, digit or space, and splits on single spaces.  The
deletion joins or shortens words ('check-in' -> 'checkin', 'café' ->
'caf') and the split keeps empty tokens; operators that count words drop them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed before splitting: everything but ASCII a-z, 0-9 and space.
NON_TOKEN_PATTERN = "[^a-z0-9 ]"
TOKEN_SEPARATOR = " "
# Separator between tags in a tag string: a semicolon and one space.
TAG_SEPARATOR = "; "


def _literal_regex(text: str) -> str:
    """Java regex matching ``text`` literally."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def tokenize(text: Column | str, pattern: str = NON_TOKEN_PATTERN) -> Column:
    """Ordered tokens of a text, keeping repeats and empty tokens; null stays null."""
    cleaned = F.regexp_replace(F.lower(F.col(text) if isinstance(text, str) else text), pattern, "")
    return F.split(cleaned, _literal_regex(TOKEN_SEPARATOR))


def words(text: Column | str, pattern: str = NON_TOKEN_PATTERN) -> Column:
    """Tokens of a text without the empty ones."""
    return F.array_remove(tokenize(text, pattern), "")


def split_tags(tags: Column | str, separator: str = TAG_SEPARATOR) -> Column:
    """Lower-cased tag pieces split on exactly ``separator``, empty pieces kept."""
    column = F.col(tags) if isinstance(tags, str) else tags
    return F.split(F.lower(column), _literal_regex(separator))


def tag_set(tags: Column | str, separator: str = TAG_SEPARATOR) -> Column:
    """Distinct non-empty tags of a tag string, sorted."""
    return F.array_sort(F.array_distinct(F.array_remove(split_tags(tags, separator), "")))
