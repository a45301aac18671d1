"""Index bands and display colours as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US AQI bands as the current and record views label them: (low, high, label), both bounds
# inclusive, integer bounds so 50.5 falls in no band. The fourth label ends in a TAB.
DEFAULT_BANDS = (
    (0, 50, "Good"),
    (51, 100, "Moderate"),
    (101, 150, "Unhealthy"),
    (151, 200, "Unhealthy for Strong People\t"),
)
# Values strictly above this bound are labelled Hazardous.
DEFAULT_ABOVE = (200, "Hazardous")

# Gap-free labels used when the band is a prediction target: a value below the bound takes
# the label, so a value between two bands takes the lower one; 151 to 200 inclusive is the
# fourth band and anything above 200 is Hazardous.
CLASS_BANDS = ((51, "Good"), (101, "Moderate"), (151, "Unhealthy"))
CLASS_FOURTH = (200, "Unhealthy for Strong People")
CLASS_TOP = "Hazardous"


def aqi_level(aqi: Column, bands=DEFAULT_BANDS, above=DEFAULT_ABOVE) -> Column:
    """Band label of an index value; NULL for negatives, gaps and NULL input (no ELSE)."""
    expr = None
    for low, high, label in bands:
        cond = aqi.between(F.lit(low), F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if above is not None:
        bound, label = above
        expr = expr.when(aqi > F.lit(bound), F.lit(label))
    return expr


def aqi_colour(aqi: Column, first_match: bool = False) -> Column:
    """Display colour of the report page.

    The page tests its thresholds as separate ``if`` statements, so only orange (below 150)
    and red are reachable. ``first_match=True`` gives the intended four colours.
    """
    if first_match:
        return (
            F.when(aqi < 50, "green").when(aqi < 100, "yellow").when(aqi < 150, "orange").otherwise("red")
        )
    return F.when(aqi < 150, "orange").otherwise("red")


def aqi_class(aqi: Column) -> Column:
    """Gap-free band label (no TAB) for classification targets; values in a gap take the lower band."""
    expr = None
    for upper, label in CLASS_BANDS:
        expr = F.when(aqi < F.lit(upper), F.lit(label)) if expr is None else expr.when(aqi < F.lit(upper), F.lit(label))
    bound, label = CLASS_FOURTH
    return expr.when(aqi <= F.lit(bound), F.lit(label)).otherwise(F.lit(CLASS_TOP))
