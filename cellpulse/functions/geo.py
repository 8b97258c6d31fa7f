"""Coordinates, bounding boxes and the cell grid."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from cellpulse.functions.numbers import floor_div

CELL_COLUMNS = ("cell_lat", "cell_lng")
AREA_COLUMNS = ("area_lat", "area_lng")


class BoundingBox(NamedTuple):
    """South-west and north-east corners, longitude first. Must not cross the antimeridian."""

    sw_lng: float | Column
    sw_lat: float | Column
    ne_lng: float | Column
    ne_lat: float | Column

    def holds(self, lat: Column, lng: Column) -> Column:
        """Check whether the box contains the point, edges included. Never true for null or NaN."""
        return lat.between(self.sw_lat, self.ne_lat) & lng.between(
            self.sw_lng, self.ne_lng
        )


WORLD_BOUNDS = BoundingBox(-180.0, -90.0, 180.0, 90.0)


def area_of_cell(cells_per_side: int) -> list[Column]:
    """Return the cell's `area_lat` and `area_lng` on a grid of squares `cells_per_side` wide."""
    return [
        floor_div(col(cell_col), cells_per_side).alias(area_col)
        for cell_col, area_col in zip(CELL_COLUMNS, AREA_COLUMNS)
    ]


def is_at_origin() -> Column:
    """Check whether a non-empty summary is centred on (0, 0), as sent by devices with no GPS fix."""
    return (col("n") > 0) & (col("lat") == 0) & (col("lng") == 0)
