"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from tidemark.functions.numeric import nan_to_null, parse_double, parse_whole
from tidemark.functions.geo import (
    chord_for_km,
    haversine_km,
    mercator_x,
    mercator_y,
    mercator_to_lat,
    mercator_to_lon,
    unit_vector,
)
from tidemark.functions.text import contains_token, title_label

__all__ = [
    "nan_to_null", "parse_double", "parse_whole",
    "chord_for_km", "haversine_km", "mercator_x", "mercator_y", "mercator_to_lat",
    "mercator_to_lon", "unit_vector", "contains_token", "title_label",
]
