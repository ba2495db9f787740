"""The map's heat ramp as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ramp stops: white at 0, orange #ff8a25 at 0.5, dark brown #7a1d00 at 1.
RAMP = ((0.0, (255, 255, 255)), (0.5, (255, 138, 37)), (1.0, (122, 29, 0)))


def heat_color(scale: Column) -> Column:
    """``'#rrggbb'`` by linear interpolation between the two stops around
    ``scale``, each channel rounded half up."""
    (s0, c0), (s1, c1), (s2, c2) = RAMP

    def channel(i: int) -> Column:
        low = F.lit(c0[i]) + (F.lit(c1[i] - c0[i])) * (scale - s0) / (s1 - s0)
        high = F.lit(c1[i]) + (F.lit(c2[i] - c1[i])) * (scale - s1) / (s2 - s1)
        value = F.when(scale <= s1, low).otherwise(high)
        return F.floor(value + F.lit(0.5)).cast("int")

    return F.format_string("#%02x%02x%02x", channel(0), channel(1), channel(2))
