"""Column functions shared by the jobs. All but ``html_unescape`` are built-in Spark expressions."""

from metagame.functions.columns import (
    all_digits_to_int,
    half_up_rate,
    page_key,
    parse_start_time,
    percent_label,
    round_half_even,
    set_code_of_url,
    valid_start_time,
    volume_weight,
    winner,
)
from metagame.functions.html import html_unescape, strip_tags, unicode_strip

__all__ = [
    "all_digits_to_int", "half_up_rate", "page_key", "parse_start_time", "percent_label",
    "round_half_even", "set_code_of_url", "valid_start_time", "volume_weight", "winner",
    "html_unescape", "strip_tags", "unicode_strip",
]
