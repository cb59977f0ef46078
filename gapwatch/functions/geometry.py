"""Column functions for distances and status bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapwatch.config import FLOAT32_MAX, STATUS_COLORS, STOP_THRESHOLD, WARN_THRESHOLD


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def planar_distance(x1, y1, x2, y2) -> Column:
    """Euclidean distance with 32-bit rounding at both ends.

    The differences are taken in float32, squared and summed in float64, and
    the root is rounded back to float32.  So x = 1.1 and x = 4.1 are exactly
    3 apart, as they are for a float32 sensor.  NaN in any input gives NaN.
    """
    dx = (_col(x2).cast("float") - _col(x1).cast("float")).cast("double")
    dy = (_col(y2).cast("float") - _col(y1).cast("float")).cast("double")
    return F.sqrt(dx * dx + dy * dy).cast("float")


def no_peer_distance() -> Column:
    """The distance of a pose with no peer: the largest float32, typed float."""
    return F.lit(FLOAT32_MAX).cast("float")


def proximity_band(distance, stop: float = STOP_THRESHOLD, warn: float = WARN_THRESHOLD) -> Column:
    """'red' below ``stop``, 'yellow' below ``warn``, else 'green'.

    NaN compares false with both thresholds and so is green.
    """
    d = _col(distance)
    stop_c = stop if isinstance(stop, Column) else F.lit(stop)
    warn_c = warn if isinstance(warn, Column) else F.lit(warn)
    nan = F.isnan(d)
    return (
        F.when(~nan & (d < stop_c), F.lit("red"))
        .when(~nan & (d < warn_c), F.lit("yellow"))
        .otherwise(F.lit("green"))
    )


def band_rgb(band, colors: dict | None = None) -> Column:
    """The (r, g, b) struct of a band name."""
    colors = colors or STATUS_COLORS
    b = _col(band)
    expr = None
    for name, (r, g, bl) in colors.items():
        rgb = F.struct(F.lit(r).alias("r"), F.lit(g).alias("g"), F.lit(bl).alias("b"))
        expr = F.when(b == name, rgb) if expr is None else expr.when(b == name, rgb)
    return expr


def movement_signal(distance, stop=STOP_THRESHOLD) -> Column:
    """True below ``stop``, False above it, null (hold the state) at exactly
    ``stop`` or for NaN.  The no-peer distance counts as above."""
    d = _col(distance)
    s = stop if isinstance(stop, Column) else F.lit(stop)
    return F.when(~F.isnan(d) & (d < s), F.lit(True)).when(~F.isnan(d) & (d > s), F.lit(False))
