"""Data quality rules for validating messages."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import parse_local_time
from gustline.functions.message_ids import is_well_formed
from gustline.schemas import MESSAGE_FIELDS

MEASURES = [name for name, data_type in MESSAGE_FIELDS.items() if data_type != "string"]


@dataclass(frozen=True)
class SensorLimits:
    """The inclusive (min, max) range of valid values for each sensor type."""

    temperature: tuple[float, float] = (-40, 65)
    humidity: tuple[float, float] = (1, 100)
    pressure: tuple[float, float] = (850, 1100)
    wind: tuple[float, float] = (0, 250)
    direction: tuple[float, float] = (0, 15)
    rain: tuple[float, float] = (0, float("inf"))


def with_faults(
    messages: DataFrame, limits: SensorLimits = SensorLimits()
) -> DataFrame:
    """Add `faults`, the comma-separated rules that a hub message fails, and `accepted`, true if it fails none."""
    failure_conditions = {
        "rec_time": parse_local_time().isNull(),
        "message_id": ~is_well_formed("envelope.message_id"),
        "missing": reduce(or_, map(F.isnull, MEASURES)),
        "temperature": _any_out_of_range(limits.temperature, "temp_out", "temp_in"),
        "humidity": _any_out_of_range(limits.humidity, "hum_out", "hum_in"),
        "pressure": _any_out_of_range(limits.pressure, "abs_pres"),
        "wind": _any_out_of_range(limits.wind, "wind_avg", "wind_gust")
        | (F.col("wind_gust") < F.col("wind_avg")),
        "direction": _any_out_of_range(limits.direction, "wind_dir"),
        "rain": _any_out_of_range(limits.rain, "rain_total"),
    }
    faults = F.concat_ws(
        ",",
        *(F.when(condition, rule) for rule, condition in failure_conditions.items())
    )
    return messages.withColumn("faults", faults).withColumn(
        "accepted", F.col("faults") == ""
    )


def nullify_invalid_air_measures(
    messages: DataFrame, limits: SensorLimits = SensorLimits()
) -> DataFrame:
    """Set out-of-range outdoor temperature, humidity and pressure values to null."""
    ranges = {
        "temp_out": limits.temperature,
        "hum_out": limits.humidity,
        "abs_pres": limits.pressure,
    }
    return messages.withColumns(
        {
            name: F.when(~_any_out_of_range(bounds, name), F.col(name))
            for name, bounds in ranges.items()
        }
    )


def _any_out_of_range(bounds: tuple[float, float], *measures: str) -> Column:
    return reduce(or_, (~F.col(name).between(*bounds) for name in measures))
