"""DataFrame operators: each takes and returns DataFrames and chains with ``transform``."""

from .aggregate import (
    count_by_key,
    count_rows,
    dedup_by_key,
    exact_mean,
    group_values,
    mean_by_key,
    select_distinct,
    top_n_per_group,
    union_distinct,
)
from .compare import changed_rows, differing_copies
from .custom import combine_per_key, flat_map, map_with_side_input, multi_output
from .integrity import (
    broken_rules,
    find_orphans,
    flag_exists,
    lookup_join,
    LOOKUP_SALT,
    repair_foreign_key,
    salted_join,
)
from .order import number_rows, sums_before
from .profile import profile_tables
from .reshape import explode_delimited, explode_items, key_by
from .routing import route, split_tagged, tag_rows
from .similarity import count_pairs, one_edit_apart, similar_sets
from .sketches import approx_distinct_by_key, approx_quantiles_by_key, frequent_items, heavy_hitters
from .slots import assign_slots

__all__ = [
    "approx_distinct_by_key", "approx_quantiles_by_key", "assign_slots", "broken_rules", "changed_rows", "combine_per_key", "count_by_key",
    "count_pairs", "count_rows", "dedup_by_key", "differing_copies", "exact_mean", "explode_delimited", "explode_items",
    "find_orphans", "flag_exists", "flat_map", "frequent_items", "group_values",
    "heavy_hitters", "key_by", "lookup_join", "LOOKUP_SALT", "map_with_side_input", "mean_by_key", "multi_output",
    "number_rows", "one_edit_apart", "profile_tables", "repair_foreign_key", "route", "salted_join", "select_distinct", "similar_sets", "split_tagged",
    "sums_before", "tag_rows", "top_n_per_group", "union_distinct",
]
