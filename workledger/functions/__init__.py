"""Column-level helpers built only from Spark's built-in functions."""

from workledger.functions.keys import fold_key, row_key
from workledger.functions.money import truncated_mean, truncated_ratio, round_money
from workledger.functions.dates import parse_ymd

__all__ = ["fold_key", "row_key", "truncated_mean", "truncated_ratio", "round_money",
           "parse_ymd"]
