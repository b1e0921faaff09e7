"""Reusable DataFrame operators: latest row, most frequent value, ranks, quantiles."""

from spendscope.operators.frequency import most_frequent
from spendscope.operators.latest import latest_by
from spendscope.operators.price import price_reference, price_reference_groups
from spendscope.operators.quantiles import approx_group_quantiles, group_quantiles, value_bucket
from spendscope.operators.ranking import Total, dense_key, global_rank, in_order, running_sum

__all__ = [
    "Total", "approx_group_quantiles", "dense_key", "global_rank", "group_quantiles", "in_order", "latest_by",
    "most_frequent", "price_reference", "price_reference_groups", "running_sum", "value_bucket",
]
