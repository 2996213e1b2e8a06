"""The weather vocabulary and the 14-slot feature encoding of a matched event.

Slots 0-6 flag the event type, 7-12 its severity, and slot 13 carries precipitation in
inches. Comparison is exact: case and surrounding spaces matter, and anything else (the
``None`` marker of unmatched rows included) leaves its block at zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types in feature-slot order (slots 0-6).
WEATHER_TYPES = ("Cold", "Fog", "Hail", "Precipitation", "Rain", "Snow", "Storm")
# Severities in feature-slot order (slots 7-12).
SEVERITIES = ("Light", "Moderate", "Heavy", "Severe", "Other", "UNK")
# Text that marks "no matched event" in saved sets; known, but encodes as zeros.
NO_EVENT = "None"

PRECIP_TERM = "precip"
INTERCEPT_TERM = "intercept"
FEATURE_NAMES = WEATHER_TYPES + SEVERITIES + (PRECIP_TERM,)
N_FEATURES = len(FEATURE_NAMES)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_features(wx_type: Column | str, severity: Column | str, precip: Column | str) -> Column:
    """``array<double>`` of the 14 features; null precipitation counts as 0.0."""
    t, s, p = _col(wx_type), _col(severity), _col(precip)
    flags = [F.when(t == v, 1.0).otherwise(0.0) for v in WEATHER_TYPES]
    flags += [F.when(s == v, 1.0).otherwise(0.0) for v in SEVERITIES]
    return F.array(*flags, F.coalesce(p.cast("double"), F.lit(0.0)))


def type_slot(value: Column | str) -> Column:
    """Feature slot of an event type, or null."""
    return F.element_at(F.create_map(*[x for i, v in enumerate(WEATHER_TYPES) for x in (F.lit(v), F.lit(i))]), _col(value))


def severity_slot(value: Column | str) -> Column:
    """Feature slot of a severity, or null."""
    base = len(WEATHER_TYPES)
    pairs = [x for i, v in enumerate(SEVERITIES) for x in (F.lit(v), F.lit(base + i))]
    return F.element_at(F.create_map(*pairs), _col(value))
