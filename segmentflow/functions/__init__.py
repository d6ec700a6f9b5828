"""Column expressions shared by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from segmentflow.functions.dates import (
    date_from_parts,
    days_between,
    hours_between,
    month_start,
)
from segmentflow.functions.text import clean_export_line, normal_name, trimmed_lower
from segmentflow.functions.graph import (
    PALETTE,
    DEFAULT_COLOR,
    floor_percent,
    round_half_up_percent,
    segment_color,
    node_label,
)

__all__ = [
    "date_from_parts",
    "days_between",
    "hours_between",
    "month_start",
    "clean_export_line",
    "normal_name",
    "trimmed_lower",
    "PALETTE",
    "DEFAULT_COLOR",
    "floor_percent",
    "round_half_up_percent",
    "segment_color",
    "node_label",
]
