"""Column expressions and join helpers shared by batch and streaming jobs."""

from fareline.functions.columns import (
    epoch_seconds, event_json, is_tipped, seconds_since_midnight, tip_ratio, utc_date, zone_label,
)
from fareline.functions.joins import broadcast_bounded

__all__ = ["broadcast_bounded", "epoch_seconds", "event_json", "is_tipped",
           "seconds_since_midnight", "tip_ratio", "utc_date", "zone_label"]
