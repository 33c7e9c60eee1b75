"""Label cleaning for dirty categorical text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing blanks and no-break spaces (U+00A0).
_EDGE_BLANKS = "^[ \u00a0]+|[ \u00a0]+$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_blanks(col) -> Column:
    """Remove leading/trailing blanks and no-break spaces; null stays null."""
    return F.regexp_replace(_c(col), _EDGE_BLANKS, "")


def canonical_level(col, levels: Sequence[str]) -> Column:
    """The level of ``levels`` equal to the stripped value ignoring case, else null."""
    key = F.lower(strip_blanks(col))
    out = None
    for level in levels:
        cond = key == F.lit(level.lower())
        out = F.when(cond, F.lit(level)) if out is None else out.when(cond, F.lit(level))
    return out.otherwise(F.lit(None).cast("string"))


def column_name_for(value: str, prefix: str = "target_") -> str:
    """Column name of a target value: prefix + lower-cased value, blanks as '_'."""
    return prefix + value.lower().replace(" ", "_")


STRIP_SQL = r"regexp_replace({c}, '^[ \x{{00A0}}]+|[ \x{{00A0}}]+$', '', 'g')"
