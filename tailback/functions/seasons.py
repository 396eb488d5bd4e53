"""Time-of-day and day-of-week features for traffic seasonality."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, minute, sin, weekday, when

# First and last hour of each rush-hour period, inclusive.
MORNING_RUSH = (7, 10)
EVENING_RUSH = (17, 20)
# Days are numbered from Monday = 0.
SATURDAY = 5

CALENDAR_FEATURES = (
    "hour",
    "minute",
    "day_of_week",
    "is_weekend",
    "is_rush_hour",
    "time_sin",
    "time_cos",
    "day_sin",
    "day_cos",
)


def rush(time: Column) -> Column:
    """Return 'morning' or 'evening' during rush hour, otherwise null."""
    hour = F.hour(time)
    return when(hour.between(*MORNING_RUSH), "morning").when(
        hour.between(*EVENING_RUSH), "evening"
    )


def is_rush_hour(time: Column) -> Column:
    """Return 1 during rush hour, otherwise 0."""
    return rush(time).isNotNull().cast("int")


def calendar_columns(time: Column) -> dict[str, Column]:
    """Build calendar features from a local time. Cyclical encoding keeps 23:00 next to 00:00."""
    hour, day = F.hour(time), weekday(time)
    hour_angle = hour * math.tau / 24
    day_angle = day * math.tau / 7
    return {
        "hour": hour,
        "minute": minute(time),
        "day_of_week": day,
        "is_weekend": (day >= SATURDAY).cast("int"),
        "is_rush_hour": is_rush_hour(time),
        "time_sin": sin(hour_angle),
        "time_cos": cos(hour_angle),
        "day_sin": sin(day_angle),
        "day_cos": cos(day_angle),
    }
