"""String helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (spaces, tabs, line breaks, no-break and ideographic
# spaces) plus the information separators U+001C..U+001F, at either end.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_unicode(c: Column) -> Column:
    """Remove Unicode white space at both ends; inner characters are kept."""
    return F.regexp_replace(c, _EDGE_SPACE, "")
