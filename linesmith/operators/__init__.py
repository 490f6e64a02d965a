"""Reusable DataFrame -> DataFrame steps.

They are written so that a hot key (one group holding a large share of all
rows) never lands whole in one task: extremes and arg-extremes are partial
aggregates combined map-side, top-k trims each map task's output before the
shuffle, and ranked positions are split by a second key.
"""

from linesmith.operators.grouping import (
    first_per_group,
    positions_within_groups,
    sorted_list_per_group,
    sorted_value_counts,
    tagged_union,
    top_k_per_group,
)
from linesmith.operators.layout import age_band, cluster_by_key, route_by_value, secondary_sort

__all__ = [
    "age_band",
    "cluster_by_key",
    "first_per_group",
    "positions_within_groups",
    "route_by_value",
    "secondary_sort",
    "sorted_list_per_group",
    "sorted_value_counts",
    "tagged_union",
    "top_k_per_group",
]
