"""Column expressions shared by the indicators (all JVM-side built-ins)."""

from vocatlas.functions.scalar import (
    c0,
    clamp,
    clean_label,
    clean_value,
    code_major_group,
    course_axis,
    exact,
    half_up,
    ratio,
    ratio_diff,
    ratio_mean2,
    round_ratio,
    safe_percent,
    target_gap,
    trunc_long,
)

__all__ = [
    "c0", "clamp", "clean_label", "clean_value", "code_major_group", "course_axis", "exact", "half_up",
    "ratio", "ratio_diff", "ratio_mean2", "round_ratio", "safe_percent", "target_gap", "trunc_long",
]
