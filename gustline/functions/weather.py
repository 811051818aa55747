"""Weather formulas and station constants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gustline.functions.columns import ColumnOrName, as_column

# Labels for wind vane positions 0 to 15, clockwise from south, and the fallback sent for any other value.
COMPASS_POINTS = (
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
)
UNKNOWN_POINT = "None"

# Client defaults: barometer offset in hPa, m/s to km/h factor, and heat alert threshold in degrees Celsius.
PRESSURE_OFFSET = 9.6
KPH_PER_MPS = 3.6
HEAT_LIMIT = 40.0

# Coefficients of the Magnus formula over water.
MAGNUS_SLOPE = 17.62
MAGNUS_CELSIUS = 243.12


def is_valid_wind_direction(direction: ColumnOrName) -> Column:
    """Check whether a wind direction is one of the 16 vane positions."""
    return as_column(direction).between(0, len(COMPASS_POINTS) - 1)


def compass_point(direction: ColumnOrName) -> Column:
    """Map a vane position to its compass label. Out-of-range values map to 'None' and nulls are preserved."""
    direction = as_column(direction)
    labels = F.split(F.lit(" ".join(COMPASS_POINTS)), " ")
    label = F.get(labels, direction.try_cast("int"))
    return F.when(direction.isNotNull(), F.coalesce(label, F.lit(UNKNOWN_POINT)))


def bearing(direction: ColumnOrName) -> Column:
    """Convert a vane position to the bearing the wind blows from, in radians clockwise from north."""
    return F.radians(as_column(direction) * (360 / len(COMPASS_POINTS)) + 180)


def is_hot(temperature: ColumnOrName = "temp_out", limit: float = HEAT_LIMIT) -> Column:
    """Check whether a temperature is strictly above the alert threshold. Return false for null."""
    return F.coalesce(as_column(temperature) > limit, F.lit(False))


def is_valid_status(status_col: str = "status") -> Column:
    """Check whether the sensor poll succeeded. A null flag means no data was returned."""
    return F.col(f"{status_col}.lost_connection").eqNullSafe(False)


def dew_point(temperature: ColumnOrName, humidity: ColumnOrName) -> Column:
    """Compute the dew point in degrees Celsius from temperature and relative humidity in percent."""
    temperature = as_column(temperature)
    gamma = F.ln(as_column(humidity) / 100) + MAGNUS_SLOPE * temperature / (
        MAGNUS_CELSIUS + temperature
    )
    return MAGNUS_CELSIUS * gamma / (MAGNUS_SLOPE - gamma)


def midpoint(measure: str) -> Column:
    """Return the midpoint of the hourly min and max for 'temp', 'humidity' or 'air_pressure'."""
    return (F.col(f"{measure}_min") + F.col(f"{measure}_max")) / 2
