"""Text helpers for SQL sources, name lists and distinguished names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanlake.functions.codes import col_of

# A line comment runs to the end of its line; a block comment runs to the
# first closing mark, or to the end of the text when unclosed.  At each
# position the earlier marker wins, so "--" inside a block comment belongs to
# the block and "/*" after "--" belongs to the line comment.
COMMENT_PATTERN = r"(?s)--[^\n]*|/\*.*?(?:\*/|\z)"


def mask_comments(text) -> Column:
    """Replace every SQL line and block comment with one space."""
    return F.regexp_replace(col_of(text), COMMENT_PATTERN, " ")


def split_list(s) -> Column:
    """A comma list as trimmed items; empty items are kept."""
    return F.transform(F.split(col_of(s), ","), lambda x: F.trim(x))


# Commas that separate distinguished-name components: not escaped by a backslash.
DN_SEPARATOR = r"(?<!\\),"


def dn_components(dn) -> Column:
    """Components of a distinguished name; escaped commas do not split."""
    return F.split(col_of(dn), DN_SEPARATOR)


def without_prefix(component, n: int = 3) -> Column:
    """A component less its first ``n`` characters (``CN=``, ``OU=``), empty if shorter."""
    return F.substring(col_of(component), n + 1, 1 << 30)


def regex_literal(c) -> Column:
    """Escape regex metacharacters in a column so it matches itself literally."""
    return F.regexp_replace(col_of(c), r"([\\^$.|?*+()\[\]{}])", r"\\$1")


def path_segment(path, from_end: int) -> Column:
    """The ``from_end``-th segment of a slash path counted from the end (1 = file name), or null."""
    return F.try_element_at(F.split(col_of(path), "/"), F.lit(-from_end))


def base_name(file_name) -> Column:
    """File name less a final ``.sql`` or ``.sqlproj`` extension, case-insensitive."""
    return F.regexp_replace(col_of(file_name), r"(?i)\.(sql|sqlproj)$", "")
