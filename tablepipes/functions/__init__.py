"""Column-level helpers: each returns a ``Column`` built from Spark built-ins."""

from tablepipes.functions.columns import (
    any_differs,
    duration_text,
    mask_characters,
    micros_since_epoch,
    ntz_literal,
    parse_flag,
    round_sig_figs,
    utc_instant,
    utc_wall_time,
    whole_minutes,
    whole_seconds,
)

__all__ = [
    "any_differs",
    "duration_text",
    "mask_characters",
    "micros_since_epoch",
    "ntz_literal",
    "parse_flag",
    "round_sig_figs",
    "utc_instant",
    "utc_wall_time",
    "whole_minutes",
    "whole_seconds",
]
