"""Reusable DataFrame operators for dimensional modelling and analysis."""

from starmart.operators.transforms import (
    filter_case,
    recode,
    zero_if_unknown,
)
from starmart.operators.joins import (
    lookup_key,
    expand_dimension,
    attach_group_measure,
    broadcast_if_small,
)
from starmart.operators.aggregates import distinct_on, count_distinct_by
from starmart.operators.keys import dense_key, unique_key
from starmart.operators.preview import preview

__all__ = [
    "filter_case",
    "recode",
    "zero_if_unknown",
    "lookup_key",
    "expand_dimension",
    "attach_group_measure",
    "broadcast_if_small",
    "distinct_on",
    "count_distinct_by",
    "dense_key",
    "unique_key",
    "preview",
]
