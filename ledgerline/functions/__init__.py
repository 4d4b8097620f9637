"""Column-level functions: every one returns a Spark ``Column`` built from
built-in expressions, so it stays inside whole-stage code generation."""

from ledgerline.functions.numeric import (
    half_up, long_from_text, nan_to_null, ratio_half_up, safe_div, pearson_from_moments,
)
from ledgerline.functions.text import (
    capitalize_first, clean_email, normalize_event_type, strip_ws, title_letter_runs,
)
from ledgerline.functions.datetime import (
    month_index, parse_iso_date, parse_mixed_timestamp, utc_date, utc_month_start,
)
