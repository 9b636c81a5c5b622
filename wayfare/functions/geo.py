"""Geospatial expressions for the taxi grid, compass codes and great-circle distances."""

# The published grid: 300-unit cells with the origin at 120 E, 30 N, and 10,000 units per degree.
ORIGIN_LON, ORIGIN_LAT = 120, 30
UNITS_PER_DEGREE = 10_000
CELL_UNITS = 300

# Compass codes indexed by the sign of the displacement: rows are east (-1, 0, 1) and columns are
# north (-1, 0, 1). Codes run clockwise from 0 (west); no movement also maps to 0.
MOVE_CODES = (
    (7, 0, 1),
    (6, 0, 2),
    (5, 4, 3),
)

# The global grid is 12,000 cells wide and 6,000 high, so ids with these strides never collide.
CELL_ID_EAST = 2**13
CELL_ID_RANGE = 2**27

EARTH_RADIUS_KM = 6371


def grid_cell(degrees: str, origin: int) -> str:
    """Return the index of the grid cell containing a longitude or latitude.

    Cell boundaries are defined in 32-bit floats with truncation toward zero, so cell 0 is twice as
    wide as the others. Higher precision would move positions near a boundary to the adjacent cell.
    """
    return f"int(int((float({degrees}) - {origin}F) * {UNITS_PER_DEGREE}F) div {CELL_UNITS})"


def cell_centre(index: str, origin: int) -> str:
    """Return the longitude or latitude published as the cell's centre."""
    return f"({origin} + ({CELL_UNITS} * ({index}) + {CELL_UNITS // 2}) / {UNITS_PER_DEGREE})"


def cell_from_centre(degrees: str, origin: int) -> str:
    """Convert a published centre coordinate to its cell index; the inverse of `cell_centre`."""
    return f"int(round(((({degrees}) - {origin}) * {UNITS_PER_DEGREE} - {CELL_UNITS // 2}) / {CELL_UNITS}))"


def cell_id(cell_x: str, cell_y: str) -> str:
    """Encode a cell as a single integer that sorts by x, then y."""
    return f"({CELL_ID_EAST}L * ({cell_x}) + ({cell_y}))"


def decode_cell_id(encoded_id: str) -> tuple[str, str]:
    """Decode a `cell_id` into its x and y indices."""
    cell_x = f"int(rint(({encoded_id}) / {CELL_ID_EAST}))"
    return cell_x, f"int(({encoded_id}) - {CELL_ID_EAST} * {cell_x})"


def move_direction(dx: str, dy: str) -> str:
    """Return the compass code for a displacement of `dx` cells east and `dy` cells north."""
    codes = ", ".join(str(code) for row in MOVE_CODES for code in row)
    return f"get(array({codes}), int(3 * signum({dx}) + signum({dy}) + 4))"


def great_circle_km(lon: str, lat: str, other_lon: str, other_lat: str) -> str:
    """Return the haversine distance in km between two positions. Arguments must be column names."""
    haversine = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2) "
        f"+ cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({other_lon} - {lon}) / 2), 2)"
    )
    all_not_null = f"{lon} + {lat} + {other_lon} + {other_lat} IS NOT NULL"
    return f"IF({all_not_null}, 2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1D))), NULL)"


def globe_position(lon: str, lat: str) -> dict[str, str]:
    """Return Earth-centred Cartesian `x`, `y` and `z` in km, which are continuous at the poles and antimeridian."""
    return {
        "x": f"{EARTH_RADIUS_KM} * cos(radians({lat})) * cos(radians({lon}))",
        "y": f"{EARTH_RADIUS_KM} * cos(radians({lat})) * sin(radians({lon}))",
        "z": f"{EARTH_RADIUS_KM} * sin(radians({lat}))",
    }
