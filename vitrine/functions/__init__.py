"""Column expressions built from Spark built-ins; they run inside whole-stage codegen."""

from vitrine.functions.calendar import (
    WEEKDAY_NAMES,
    calendar_parts,
    parse_timestamp,
    weekday_name,
    weekday_number,
)
from vitrine.functions.labels import (
    customer_segment,
    is_registered,
    is_suspicious_price,
    label_unknown,
    price_position,
    price_tier,
    sold_before_registration,
)
from vitrine.functions.money import (
    average_ticket,
    divide_half_up,
    line_revenue,
    mean_to_cents,
    money_total,
    pct_difference,
    ratio,
    to_money,
)
from vitrine.functions.text import (
    TITLES,
    clean_text,
    normalize_name,
    normalize_state,
    starts_with_title,
)

__all__ = [
    "TITLES",
    "WEEKDAY_NAMES",
    "average_ticket",
    "calendar_parts",
    "clean_text",
    "customer_segment",
    "divide_half_up",
    "is_registered",
    "is_suspicious_price",
    "label_unknown",
    "line_revenue",
    "mean_to_cents",
    "money_total",
    "normalize_name",
    "normalize_state",
    "parse_timestamp",
    "pct_difference",
    "price_position",
    "price_tier",
    "ratio",
    "sold_before_registration",
    "starts_with_title",
    "to_money",
    "weekday_name",
    "weekday_number",
]
