"""Row-level arithmetic and recoding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    asin,
    coalesce,
    col,
    concat,
    cos,
    get,
    greatest,
    least,
    lit,
    nanvl,
    nullifzero,
    pi,
    radians,
    sin,
    sqrt,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6371.0


def parse_year(text: Column) -> Column:
    """Parse a four-digit year, ignoring surrounding spaces; return null for any other string."""
    return when(text.rlike(r"\A *[0-9]{4} *\z"), text.try_cast("int"))


def scaled_ratio(numerator: Column, denominator: Column, factor: float) -> Column:
    """Return ``numerator * factor / denominator``, or null if the denominator is zero."""
    return try_divide(numerator * float(factor), denominator)


def linear_score(value: Column, slope: float, intercept: float) -> Column:
    """Return ``value * slope + intercept``."""
    return value * slope + intercept


def map_category(
    value: Column, groups: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Map ``value`` to the first group that contains it, or to ``default`` if null or unmatched."""
    cases = [when(value.isin(list(members)), name) for name, members in groups.items()]
    return coalesce(*cases, lit(default))


def index_of(values: Sequence, value: Column) -> Column:
    """Return the zero-based index of ``value`` in ``values``, or null if not found."""
    position = array_position(lit(list(values)), value) if values else lit(0)
    return (nullifzero(position) - 1).cast("int")


def value_at_index(
    values: Sequence, index: Column, type_if_empty: str = "int"
) -> Column:
    """Return the element of ``values`` at a zero-based index, or null if out of bounds."""
    values_array = (
        lit(list(values)) if values else array().cast(f"array<{type_if_empty}>")
    )
    return get(values_array, index.cast("int"))


def group_id_or_default(group_col: str | None) -> Column:
    """Return the row's group id as ``group``, defaulting to 0 if no group column is given."""
    return (col(group_col) if group_col else lit(0)).cast("int").alias("group")


def stratum_key(columns: Sequence[str], separator: str = "_") -> Column:
    """Concatenate columns into a stratum key; null if any column is null, to avoid collisions."""
    parts = [
        part for name in columns for part in (lit(separator), col(name).cast("string"))
    ]
    return concat(*parts[1:])


def bin_index(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Assign a non-null value to one of ``num_bins`` equal-width bins from ``low`` to ``high``.

    Values at or beyond a bound are clamped to the first or last bin. A zero-width range has only
    bin 0.
    """
    position = coalesce(try_divide(value - low, lit((high - low) / num_bins)), lit(0.0))
    return least(greatest(position, lit(0.0)), lit(num_bins - 1.0)).cast("int")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in km between points in degrees; null if any input is."""
    lat_term = sin(radians(lat2 - lat1) / 2) ** 2
    lon_term = sin(radians((lon2 - lon1) % 360) / 2) ** 2
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lon_term
    # For antipodal points, rounding can push the value just above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(haversine)), pi() / 2)
