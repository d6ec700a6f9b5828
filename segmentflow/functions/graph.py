"""Expressions used by the flow graph and segment summaries."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour of each value segment in the flow graph; any other name is DEFAULT_COLOR.
PALETTE = {
    "Loyals": "green",
    "Superstars": "lightgreen",
    "Casual": "orange",
    "Up and coming": "grey",
    "Getting to grips": "lightblue",
    "Unconvinced": "yellow",
    "Been and Gone": "red",
    "Not streamed": "pink",
}
DEFAULT_COLOR = "lightgrey"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_color(name: Column | str, palette: dict[str, str] | None = None) -> Column:
    """Palette colour for a segment name, exact match; null and unknown names
    get the default colour. The palette is a map literal, so no join runs."""
    pal = PALETTE if palette is None else palette
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(pal.items())])
    key = _as_col(name)
    return F.coalesce(F.when(key.isNotNull(), F.element_at(lookup, key)), F.lit(DEFAULT_COLOR))


def floor_percent(part: Column | str, whole: Column | str) -> Column:
    """``floor(100 * part / whole)`` in exact 64-bit integer arithmetic."""
    p = _as_col(part).cast("long")
    w = _as_col(whole).cast("long")
    return F.when(w != 0, F.call_function("div", p * F.lit(100), w))


def round_half_up_percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded half up, in exact integer arithmetic."""
    p = _as_col(part).cast("long")
    w = _as_col(whole).cast("long")
    return F.when(w != 0, F.call_function("div", p * F.lit(200) + w, w * F.lit(2)))


def node_label(name: Column | str, weight: Column | str, pct: Column | str) -> Column:
    """``<name>\\n<weight> events\\n<pct>% of customers``; a null name is empty."""
    return F.concat(
        F.coalesce(_as_col(name), F.lit("")),
        F.lit("\n"),
        _as_col(weight).cast("string"),
        F.lit(" events\n"),
        _as_col(pct).cast("string"),
        F.lit("% of customers"),
    )
