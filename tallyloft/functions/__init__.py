"""Column expressions used across the jobs."""

from tallyloft.functions.numbers import (
    INT_TEXT_PATTERN, exact_percent, exact_round_div, half_away_round, is_int32_text,
    is_int_text, percent_label, strict_int32, to_int32,
)
from tallyloft.functions.quarters import QUARTER_PATTERN, is_quarter_id, quarter_id_of, year_of_quarter
from tallyloft.functions.sqlcompat import (
    current_year, element_1based, json_each_text, position_1based, row_to_json,
)
from tallyloft.functions.text import (
    blank_to_null, blank_to_null_all, concat_strict, replace_literal, split_literal, strip_chars,
    upper_equals,
)

__all__ = [
    "INT_TEXT_PATTERN", "QUARTER_PATTERN", "blank_to_null", "blank_to_null_all", "concat_strict",
    "current_year", "element_1based", "exact_percent", "exact_round_div", "half_away_round",
    "is_int32_text", "is_int_text", "is_quarter_id", "json_each_text", "percent_label",
    "position_1based", "quarter_id_of", "replace_literal", "row_to_json", "split_literal",
    "strict_int32", "strip_chars", "to_int32", "upper_equals", "year_of_quarter",
]
