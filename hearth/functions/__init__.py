"""Column expressions built from Spark's built-in functions (JVM side, code-generated)."""

from hearth.functions.numeric import exact_percent, round2, safe_ratio
from hearth.functions.cleaning import (
    in_range_or_null, norm_lower, norm_upper, normalise_choice, placeholder_to_null)
from hearth.functions.bands import band, map_values
from hearth.functions.hashing import keyed_bucket

__all__ = [
    "exact_percent", "round2", "safe_ratio", "in_range_or_null", "norm_lower", "norm_upper",
    "normalise_choice", "placeholder_to_null", "band", "map_values", "keyed_bucket",
]
