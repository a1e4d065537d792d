"""Column functions on boxes stored as ``[x, y, width, height]`` lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_four_numbers(box: Column) -> Column:
    """True when ``box`` holds exactly four non-null numbers; false for null boxes."""
    return F.coalesce(
        (F.size(box) == 4) & F.forall(box, lambda v: v.isNotNull()),
        F.lit(False),
    )


def box_part(box: Column, i: int) -> Column:
    """Element ``i`` (0-based) of ``box``, null when out of range."""
    return F.get(box, i)


def has_area(box: Column) -> Column:
    """Four numbers with width and height above zero."""
    return is_four_numbers(box) & (box_part(box, 2) > 0) & (box_part(box, 3) > 0)


def corners(box: Column) -> dict[str, Column]:
    """``x_min, y_min, x_max, y_max`` of a box; all null unless it holds four numbers.

    No clipping or reordering: a negative width gives ``x_max < x_min``.
    """
    ok = is_four_numbers(box)
    x, y, w, h = (box_part(box, i) for i in range(4))
    return {
        "x_min": F.when(ok, x),
        "y_min": F.when(ok, y),
        "x_max": F.when(ok, x + w),
        "y_max": F.when(ok, y + h),
    }
