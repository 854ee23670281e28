"""Domain definitions shared by all jobs: measures, sections of the day and the profile layout."""

from dataclasses import dataclass
from decimal import Decimal

VALUE_TYPE = "decimal(12,4)"
MAX_VALUE = 99_999_999.9999
# The difference of two values needs one extra digit of precision.
DEPARTURE_TYPE = "decimal(13,4)"
PROFILE_TYPE = f"array<{VALUE_TYPE}>"


@dataclass(frozen=True)
class Measure:
    """A quantity reported by stations, and the names of its derived columns."""

    name: str
    short: str
    token: int
    marker: Decimal

    @property
    def total(self) -> str:
        return f"sum_{self.short}"

    @property
    def count(self) -> str:
        return f"n_{self.short}"

    @property
    def mean(self) -> str:
        return f"avg_{self.short}"


# `token` is the measure's field position in a raw line; `marker` is the sentinel value for a missing reading.
TEMPERATURE = Measure("temperature", "temp", token=3, marker=Decimal("9999.9"))
DEW_POINT = Measure("dew_point", "dew_point", token=4, marker=Decimal("9999.9"))
WIND_SPEED = Measure("wind_speed", "wind_speed", token=12, marker=Decimal("999.9"))

MEASURES = (TEMPERATURE, DEW_POINT, WIND_SPEED)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)
MEAN_NAMES = tuple(measure.mean for measure in MEASURES)
MEASURES_SCHEMA = ", ".join(f"{name} {VALUE_TYPE}" for name in MEASURE_NAMES)
MEANS_SCHEMA = ", ".join(f"{name} {VALUE_TYPE}" for name in MEAN_NAMES)

# Inclusive hour ranges of the morning, midday and evening sections. All remaining hours belong to the night section.
SECTION_HOURS = {"S1": (4, 9), "S2": (10, 15), "S3": (16, 21)}
NIGHT_SECTION = "S4"
SECTIONS = (*SECTION_HOURS, NIGHT_SECTION)

MONTHS = tuple(range(1, 13))

# A profile vector contains the three measures of S1, followed by those of S2, S3 and S4.
PROFILE_WIDTH = len(SECTIONS) * len(MEASURES)
MONTH_KEY = ("month",)
PROFILE_KEY = ("month", "station_id")
SECTION_KEY = ("station_id", "month", "section")
