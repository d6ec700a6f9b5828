"""Text cleaning for names and delimited export lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_lower(c: Column | str) -> Column:
    """Lower-cased value with surrounding spaces removed (null stays null)."""
    return F.lower(F.trim(_as_col(c)))


def normal_name(c: Column | str) -> Column:
    """The form two spellings of a name share when they differ only in case or
    surrounding spaces."""
    return trimmed_lower(c)


def clean_export_line(line: Column | str) -> Column:
    """Normalise one raw export line into tab-separated form.

    A line without any tab is comma-separated, so its commas become tabs.
    Every double quote is dropped, then trailing white space (spaces, tabs,
    carriage returns) is cut. A comma inside a segment name therefore
    survives only in tab-separated lines, as in the old text format.
    """
    raw = _as_col(line)
    tabbed = F.when(raw.contains("\t"), raw).otherwise(F.translate(raw, ",", "\t"))
    unquoted = F.translate(tabbed, '"', "")
    return F.regexp_replace(unquoted, r"\s+$", "")
