"""Column expressions: exact integer arithmetic, net sums and report metrics."""

from merchwise.functions.arith import dec, idiv, net, net_sum, rdiv
from merchwise.functions.metrics import (
    amount_in_millions,
    average_selling_price,
    blank_zero_history,
    discount_rate,
    rank_delta,
    rank_movement,
    representative_code,
    sell_through,
    weeks_of_inventory,
)

__all__ = [
    "amount_in_millions",
    "average_selling_price",
    "blank_zero_history",
    "dec",
    "discount_rate",
    "idiv",
    "net",
    "net_sum",
    "rank_delta",
    "rank_movement",
    "rdiv",
    "representative_code",
    "sell_through",
    "weeks_of_inventory",
]
