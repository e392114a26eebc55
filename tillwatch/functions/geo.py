"""Sales region mapping and great-circle distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, nanvl, pi, radians, sin, sqrt

from tillwatch.functions.labels import first_match

EARTH_RADIUS_KM = 6371.0

# Countries in each sales region, spelled as in the source feed.
REGION_COUNTRIES = {
    "NORTH_AMERICA": ("United States", "Canada", "Mexico"),
    "SOUTH_AMERICA": ("Brazil", "Argentina", "Chile", "Colombia", "Peru"),
    "EUROPE": (
        "United Kingdom",
        "Germany",
        "France",
        "Spain",
        "Italy",
        "Netherlands",
        "Poland",
        "Sweden",
        "Norway",
        "Denmark",
        "Belgium",
        "Austria",
        "Switzerland",
        "Ireland",
        "Portugal",
        "Greece",
        "Czech Republic",
        "Finland",
    ),
    "ASIA": (
        "China",
        "Japan",
        "India",
        "South Korea",
        "Singapore",
        "Thailand",
        "Vietnam",
        "Indonesia",
        "Malaysia",
        "Philippines",
        "Pakistan",
        "Bangladesh",
        "Taiwan",
    ),
    "OCEANIA": ("Australia", "New Zealand"),
    "MIDDLE_EAST": ("United Arab Emirates", "Saudi Arabia", "Israel", "Turkey"),
    "AFRICA": ("South Africa", "Nigeria", "Egypt", "Kenya", "Morocco"),
}


def sales_region(country: Column) -> Column:
    """Map a country to its sales region by exact match. Unmatched and null values map to OTHER."""
    return first_match(
        (
            (country.isin(*countries), region)
            for region, countries in REGION_COUNTRIES.items()
        ),
        "OTHER",
    )


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Return whether latitude and longitude, in degrees, are both within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two structs with `latitude` and `longitude` in degrees."""

    def haversine(coordinate: str) -> Column:
        return F.pow(sin(radians(end[coordinate] - start[coordinate]) / 2), 2)

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    hav_central_angle = haversine("latitude") + cos_lat_product * haversine("longitude")
    # For antipodal points, floating-point error can push `hav_central_angle` above 1, where asin returns NaN.
    return 2 * EARTH_RADIUS_KM * nanvl(asin(sqrt(hav_central_angle)), pi() / 2)
