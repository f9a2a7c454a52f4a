"""Tag rules of the zoning analysis and the constants they use.

All comparisons are exact and case-sensitive: ``Primary`` or ``residential ``
(with a trailing space) do not match. Tag values are read from the tag map
with ``try_element_at``, so a missing key gives null.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ZoningRules:
    """Parameters of the zoning analysis; defaults are the published rules."""

    # road classes that can become zones
    road_classes: tuple[str, ...] = ("residential", "primary", "secondary", "tertiary")
    # a road whose written limit is this or lower is already slow
    speed_limit: int = 30
    # written limits that mean "already slow"
    slow_values: tuple[str, ...] = ("DE:zone:30", "DE:zone:20", "DE:zone:10", "walk")
    # facility amenities that start a social zone
    facility_amenities: tuple[str, ...] = ("school", "kindergarten", "childcare", "nursing_home", "hospital")
    social_facility_for: str = "senior"
    playground: str = "playground"
    zebra: str = "zebra"
    # building values that count as homes for noise protection
    dwelling_buildings: tuple[str, ...] = ("residential", "apartments", "house", "terrace")
    # trigger reach in metres
    social_radius: float = 50.0
    noise_radius: float = 5.0
    # road class that noise triggers apply to
    noise_road_class: str = "primary"
    residential_class: str = "residential"
    # zone growth around each road piece, and the closing radius
    zone_grow: float = 150.0
    closing_radius: float = 250.0
    # parallel-road rule: a candidate must lie this close to a road piece
    parallel_distance: float = 1.0
    # label distances, separate from the trigger radii
    social_label_distance: float = 50.0
    noise_label_distance: float = 5.0
    # metric system of all distances
    metric_srid: int = 25832
    # grid cell size of the spatial joins, metres
    cell_size: float = 500.0
    # segments per quarter circle of the closing polygons
    quarter_segments: int = 16
    # residential roads are always candidates, kept whole (the stated
    # intent); when false they are clipped by the mask like other roads
    keep_residential_whole: bool = True
    # the mask holds the zones themselves as well as their closing
    mask_includes_zones: bool = True
    # box-overlap tests on single-precision boxes rounded outwards, as a
    # database box index stores them
    single_precision_boxes: bool = False
    labels: dict = field(
        default_factory=lambda: {
            "residential": "residential",
            "social": "social_facilities",
            "noise": "noise_protection",
            "gap": "Gap filling / Zone expansion",
        }
    )


DEFAULT_RULES = ZoningRules()

# the original database job's behaviour: residential roads clipped by a mask
# that is only the closing of the zones, box tests on single-precision boxes
REFERENCE_RULES = ZoningRules(
    keep_residential_whole=False, mask_includes_zones=False, single_precision_boxes=True
)

SOCIAL = "social_facilities"
NOISE = "noise_protection"
GAP = "Gap filling / Zone expansion"
RESIDENTIAL = "residential"


def tag(tags: Column | str, key: str) -> Column:
    """Value under an exact tag key, null when absent."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.try_element_at(col, F.lit(key))


def is_low_speed(maxspeed: Column, rules: ZoningRules = DEFAULT_RULES) -> Column:
    """True when a written limit means the road is already slow.

    All-ASCII-digit values at most the limit count ('030' and '0' included);
    so do the zone values and 'walk'. Anything else, null, and digit strings
    too long for any integer give false. ``\\z`` anchors at the true end, so
    a trailing line break does not match.
    """
    digits = maxspeed.rlike(r"^[0-9]+\z")
    number = maxspeed.try_cast("decimal(38,0)")
    numeric_low = digits & (number <= F.lit(rules.speed_limit))
    return F.coalesce(numeric_low | maxspeed.isin(*rules.slow_values), F.lit(False))


def is_road_class(highway: Column, rules: ZoningRules = DEFAULT_RULES) -> Column:
    return F.coalesce(highway.isin(*rules.road_classes), F.lit(False))


def is_eligible(highway: Column, tags: Column, rules: ZoningRules = DEFAULT_RULES) -> Column:
    return is_road_class(highway, rules) & ~is_low_speed(tag(tags, "maxspeed"), rules)


def is_facility(amenity: Column, leisure: Column, tags: Column, rules: ZoningRules = DEFAULT_RULES) -> Column:
    """Schools, kindergartens, childcare, care homes, hospitals, senior
    social facilities and playgrounds (points and polygons)."""
    senior = (amenity == "social_facility") & (tag(tags, "social_facility:for") == rules.social_facility_for)
    return F.coalesce(
        amenity.isin(*rules.facility_amenities) | senior | (leisure == rules.playground), F.lit(False)
    )


def is_zebra(highway: Column, tags: Column, rules: ZoningRules = DEFAULT_RULES) -> Column:
    """Zebra crossings (points and lines)."""
    zebra = (tag(tags, "crossing") == rules.zebra) | (tag(tags, "crossing_ref") == rules.zebra)
    return F.coalesce((highway == "crossing") & zebra, F.lit(False))


def is_dwelling(building: Column, rules: ZoningRules = DEFAULT_RULES) -> Column:
    """Homes that start a noise-protection zone (points and polygons)."""
    return F.coalesce(building.isin(*rules.dwelling_buildings), F.lit(False))


def justification(is_residential: Column, near_social: Column, near_noise: Column) -> Column:
    """First matching reason: residential, social, noise, else gap filling."""
    return (
        F.when(is_residential, F.lit(RESIDENTIAL))
        .when(near_social, F.lit(SOCIAL))
        .when(near_noise, F.lit(NOISE))
        .otherwise(F.lit(GAP))
    )


# Map styling of the result: colour and long category per justification.
DISPLAY_STYLES = {
    "social_facilities": ("#9400D3", "Social facilities (school / kindergarten / hospital / playground / crossing)"),
    "noise_protection": ("#FF8C00", "Noise protection (residential buildings)"),
    "residential": ("#00BFFF", "Residential (automatic candidate)"),
    "Gap filling / Zone expansion": ("#DC143C", "Gap filling (distance < 500 m)"),
}
UNKNOWN_COLOR = "#000000"
UNNAMED_ROAD = "Unnamed road"
UNKNOWN_REASON = "unknown"
