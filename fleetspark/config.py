"""Constants and rule presets of the curation.

The curation went through three generations of rules.  ``CURRENT`` is the
default; ``FIRST`` and ``SECOND`` reproduce the older outputs.  Every numeric
threshold lives here so that callers can tune them without touching operators.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Unit conversions.
FT_PER_S_TO_MPH = 3600.0 / 5280.0  # feet per second -> miles per hour
FT_PER_S_TO_MPH_LEGACY = 0.681818  # rounded factor used by the older rules
MPH_TO_M_PER_S = 1609.34 / 3600.0  # as used for g-force: mph/s -> m/s^2
STANDARD_GRAVITY = 9.81  # m/s^2 per g
FOOT_M = 0.3048
MILE_M = 1609.344
KM_PER_MILE = 1.60934

# Earth models.
MEAN_EARTH_RADIUS_M = 6371008.8  # IUGG mean radius, used by the great-circle distance
WGS84_A = 6378137.0  # WGS-84 semi-major axis, metres
WGS84_INV_F = 298.257223563  # WGS-84 inverse flattening

# Log record layout: 16 pipe-separated fields, these positions are kept.
LOG_FIELD_COUNT = 16
LOG_FIELDS = {
    "date": 0,
    "time": 1,
    "event": 2,
    "application": 3,
    "module": 4,
    "lat": 5,
    "long": 6,
    "heading": 7,
    "speed": 8,
    "status": 15,
}
LOG_TEXT_FIELDS = ("date", "time", "event", "application", "module", "status")
LOG_NUMERIC_FIELDS = ("lat", "long", "heading", "speed")
RECORD_COLUMNS = (
    "date", "time", "event", "application", "module",
    "lat", "long", "heading", "speed", "status",
)
WHOLE = "whole"  # whether a record has all of its columns
FRAMEWORK_MODULE = "Framework"

# The six divisions of the depot dimension, in published column order.
DIVISIONS = ("North Shore", "Harbor", "Midtown", "East Valley", "West Valley", "Island")

# Labels written in the map_grouping columns.
LABEL_ACCELERATION = "Harsh Acceleration"
LABEL_BRAKING = "Harsh Braking"
LABEL_NONE = "None"

# Service window of the working dataset.
WINDOW_START = "2024-04-24"
WINDOW_END = "2024-04-30"


@dataclass(frozen=True)
class CurationRules:
    """One generation of curation rules."""

    snap_mode: str = "gap"  # gap | boundary | nearest
    mph_factor: float = FT_PER_S_TO_MPH
    mph_digits: int | None = 9  # None: no rounding
    accel_per: str = "second"  # second | hour
    accel_digits: int | None = 9
    clean: bool = True  # fault cleaning, GPS speed and harsh events
    speed_cap: bool = False
    express_low: int = 1527
    express_high: int = 2716
    express_cap_mph: float = 60.0
    local_cap_mph: float = 40.0
    # harsh event thresholds
    accel_min_mph: float = 10.0 / KM_PER_MILE
    accel_g: float = 0.3
    brake_min_mph: float = 0.0
    brake_g: float = -0.4
    gps_must_agree: bool = True  # False: the speed sensor alone decides
    # cleaners
    false_zero_jump_deg: float = 0.0002
    short_zero_max_len: int = 2
    spike_delta_mph: float = 3.0
    spike_span: int = 3
    gps_outlier_factor: float = 1.75
    gps_outlier_delta_mph: float = 20.0
    gps_outliers_braking_only: bool = False  # True: only jumps of GPS speed at harsh braking count
    vincenty_iterations: int = 200


CURRENT = CurationRules()
SECOND = replace(
    CURRENT, snap_mode="boundary", mph_factor=FT_PER_S_TO_MPH_LEGACY, accel_per="hour",
    accel_digits=None, clean=False, speed_cap=True,
)
FIRST = replace(
    CURRENT, snap_mode="nearest", mph_factor=FT_PER_S_TO_MPH_LEGACY, mph_digits=None,
    accel_digits=None, clean=False, speed_cap=True,
)
