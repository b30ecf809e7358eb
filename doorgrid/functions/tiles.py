"""Web Mercator tiles and their base-4 quadkeys.

A quadkey has one digit per zoom level: 0 top left, 1 top right, 2 bottom left, 3 bottom right.
Its prefixes are the quadkeys of the enclosing tiles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorgrid.functions.sphere import valid_position

DEEPEST_ZOOM = 23
MERCATOR_LATITUDE_LIMIT = 85.05112878


def _interleave_bits_sql(x: str, y: str) -> str:
    """Build SQL that interleaves ``x`` and ``y``, spreading their bits by parsing them as base 4."""
    return f"bigint(conv(bin({x}), 4, 10)) + 2 * bigint(conv(bin({y}), 4, 10))"


def tile_to_quadkey(x: str, y: str, zoom: int | str) -> Column:
    """Return the quadkey of the tile at column ``x`` and row ``y``."""
    return F.expr(f"lpad(conv({_interleave_bits_sql(x, y)}, 10, 4), {zoom}, '0')")


def quadkey(lat: str, lon: str, zoom: int = DEEPEST_ZOOM) -> Column:
    """Return the quadkey of the tile containing a position, or null if the position is invalid."""
    limit, size = MERCATOR_LATITUDE_LIMIT, 2**zoom
    sin_lat = f"sin(radians(greatest(-{limit}D, least({limit}D, {lat}))))"
    x_frac = f"(({lon}) + 180D) / 360"
    y_frac = f"0.5D - ln((1 + {sin_lat}) / (1 - {sin_lat})) / (4 * pi())"
    x, y = (
        f"greatest(0, least({size - 1}, floor(({frac}) * {size})))"
        for frac in (x_frac, y_frac)
    )
    return F.when(valid_position(lat, lon), tile_to_quadkey(x, y, zoom))


def z_order(lat: str = "lat", lon: str = "lon") -> Column:
    """Return a Z-order sort key for a valid position, to a few centimetres, including the poles."""
    steps_per_degree = 2**30 // 360
    x = f"floor((({lon}) + 180) * {steps_per_degree})"
    y = f"floor((({lat}) + 90) * {steps_per_degree})"
    return F.expr(_interleave_bits_sql(x, y))


def is_malformed(key: str) -> Column:
    """Check whether a quadkey contains characters other than the digits 0 to 3."""
    return F.expr(f"{key} RLIKE '[^0-3]'")


def truncate_valid_key(key: str, zoom: int) -> Column:
    """Truncate a quadkey to ``zoom`` digits, or return null if it is malformed or too short."""
    truncated = F.expr(f"if(length({key}) >= {zoom}, left({key}, {zoom}), NULL)")
    return F.when(~is_malformed(key), truncated)


def enclosing_tiles(key: str, min_zoom: int, max_zoom: int | str) -> Column:
    """Explode a quadkey into one ``(zoom, tile)`` row per prefix in the inclusive zoom range."""
    return F.expr(f"""inline(transform(sequence({min_zoom}, {max_zoom}),
                             z -> named_struct('zoom', z, 'tile', left({key}, z))))""")


def _column_sql(key: str) -> str:
    return f"bigint(conv(translate({key}, '0123', '0101'), 2, 10))"


def _row_sql(key: str) -> str:
    return f"bigint(conv(translate({key}, '0123', '0011'), 2, 10))"


def tile_x(key: str) -> Column:
    """Return the tile's column index, counted eastward from the antimeridian."""
    return F.expr(_column_sql(key))


def tile_y(key: str) -> Column:
    """Return the tile's row index, counted from the north."""
    return F.expr(_row_sql(key))


def tile_longitude(key: str, across: float = 0.5) -> Column:
    """Return the longitude at a fraction of the tile's width (0 = west edge, 1 = east edge)."""
    return F.expr(
        f"({_column_sql(key)} + {across}D) / pow(2, length({key})) * 360 - 180"
    )


def tile_latitude(key: str, down: float = 0.5) -> Column:
    """Return the latitude at a fraction of the tile's height (0 = north edge, 1 = south edge)."""
    y_frac = f"({_row_sql(key)} + {down}D) / pow(2, length({key}))"
    return F.expr(f"degrees(atan(sinh(pi() * (1 - 2 * {y_frac}))))")


def tile_centre(key: str, lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return the tile's centre as two named columns, for use with ``withColumns``."""
    return {lat: tile_latitude(key), lon: tile_longitude(key)}
