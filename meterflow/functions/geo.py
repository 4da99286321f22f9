"""Points, distances and geohash cells.

A point is a struct of ``lat`` and ``lon`` in degrees. Aggregations use an integer cell id, which
packs the column and row of the cell's south-west corner on the maximum-precision geohash grid. The
id is encoded as a geohash string only after aggregation, once per cell.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.columns import ColumnOrName, to_column

EARTH_RADIUS_METRES = 6_371_000.0
METRES_PER_MILE = 1609.344

# Planar approximation for the service area, which is near latitude 40.75.
METRES_PER_DEGREE_LON = 84_200.0
METRES_PER_DEGREE_LAT = 111_200.0

# The standard geohash base32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
MAX_CELL_LENGTH = 12
_AXIS_BITS = 30


def point(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    return F.struct(to_column(lat).alias("lat"), to_column(lon).alias("lon"))


def has_valid_coordinates(location: ColumnOrName) -> Column:
    """Check whether both coordinates are in range; null if one is missing."""
    location = to_column(location)
    return location["lat"].between(-90, 90) & location["lon"].between(-180, 180)


def is_valid_gps_fix(location: ColumnOrName) -> Column:
    """Check whether the point is in range and not (0, 0), which indicates no GPS fix."""
    location = to_column(location)
    return has_valid_coordinates(location) & (
        (location["lat"] != 0) | (location["lon"] != 0)
    )


def distance_metres(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine great-circle distance, or null if a point is missing."""
    start, end = to_column(start), to_column(end)
    sin_half_dlat = F.sin(F.radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["lon"] - start["lon"]) / 2)
    cos_lat_product = F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"]))
    half_angle = F.asin(
        F.sqrt(F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2))
    )
    # For antipodal points, floating-point error can push the sine above 1, making asin NaN.
    return 2 * EARTH_RADIUS_METRES * F.nanvl(half_angle, F.pi() / 2)


def cell_id(location: ColumnOrName, length: int = MAX_CELL_LENGTH) -> Column:
    """Return the cell id of a valid point. Boundary points map north or east where possible."""
    location = to_column(location)
    shifted_lon = F.shiftleft(_grid_index(location["lon"], 360.0), _AXIS_BITS)
    return parent_cell(shifted_lon + _grid_index(location["lat"], 180.0), length)


def parent_cell(cell: ColumnOrName, length: int | Column) -> Column:
    """Return the id of the enclosing cell at a shorter geohash length."""
    if isinstance(length, int):
        return to_column(cell).bitwiseAND(_corner_mask(length))
    masks = F.array(*(F.lit(_corner_mask(n)) for n in range(MAX_CELL_LENGTH + 1)))
    return to_column(cell).bitwiseAND(masks[length])


def cell_to_geohash(cell: ColumnOrName, length: int | Column) -> Column:
    """Encode a cell id as a standard lowercase geohash string."""
    if not isinstance(length, int):
        return F.left(cell_to_geohash(cell, MAX_CELL_LENGTH), length)
    cell = to_column(cell)
    digits = []
    for position in range(1, length + 1):
        lon_bits, lat_bits = _axis_bits(position)
        lon_index = F.shiftright(cell, 2 * _AXIS_BITS - lon_bits)
        lat_index = F.shiftright(cell, _AXIS_BITS - lat_bits)
        leading, trailing = (
            (lon_index, lat_index) if position % 2 else (lat_index, lon_index)
        )
        index = leading.bitwiseAND(7) * 4 + trailing.bitwiseAND(3) + 1
        digits.append(F.substring(F.lit(_DIGITS_BY_AXES), index.cast("int"), 1))
    return F.concat(*digits)


def geohash(location: ColumnOrName, length: int) -> Column:
    """Return the geohash of a point with valid coordinates."""
    return cell_to_geohash(cell_id(location, length), length)


def cell_position(cell: ColumnOrName, length: int) -> tuple[Column, Column]:
    """Return a cell's grid column and row at this geohash length, counted from the south-west."""
    lon_bits, lat_bits = _axis_bits(length)
    lat_index = to_column(cell).bitwiseAND((1 << _AXIS_BITS) - 1)
    return (
        F.shiftright(to_column(cell), 2 * _AXIS_BITS - lon_bits),
        F.shiftright(lat_index, _AXIS_BITS - lat_bits),
    )


def _grid_index(degrees: Column, span: float) -> Column:
    # Divide before shifting the origin so rounding cannot move a point across a cell boundary.
    index = F.floor(degrees / (span / 2**_AXIS_BITS)) + 2 ** (_AXIS_BITS - 1)
    return index - F.shiftright(index, _AXIS_BITS)


def _axis_bits(length: int) -> tuple[int, int]:
    """Return the number of longitude and latitude bits in a geohash of this length."""
    return (5 * length + 1) // 2, 5 * length // 2


def _corner_mask(length: int) -> int:
    lon_mask, lat_mask = (
        (1 << _AXIS_BITS) - (1 << _AXIS_BITS - n) for n in _axis_bits(length)
    )
    return lon_mask << _AXIS_BITS | lat_mask


def _interleave(three_bits: int, two_bits: int) -> int:
    a, b = f"{three_bits:03b}", f"{two_bits:02b}"
    return int(a[0] + b[0] + a[1] + b[1] + a[2], 2)


# Geohash digit lookup table, indexed by three bits from one axis and two from the other.
_DIGITS_BY_AXES = "".join(
    GEOHASH_ALPHABET[_interleave(a, b)] for a in range(8) for b in range(4)
)
