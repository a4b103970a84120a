"""Business labels and flags: tiers, segments, price positions, registration."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a sale whose product is not in the catalogue or has no name.
UNKNOWN_PRODUCT = "Produto não cadastrado"
# Label for a missing category or brand.
UNKNOWN_LABEL = "Não cadastrado"

# Price tiers, from the highest bound down.
PREMIUM, MEDIUM, BASIC = "PREMIUM", "MEDIO", "BASICO"
# Customer segments by revenue.
VIP, TOP_TIER, REGULAR = "VIP", "TOP_TIER", "REGULAR"
SEGMENTS = (VIP, TOP_TIER, REGULAR)
# Price positions against the competitor quotes.
DEARER_THAN_ALL = "MAIS_CARO_QUE_TODOS"
CHEAPER_THAN_ALL = "MAIS_BARATO_QUE_TODOS"
ABOVE_MEAN = "ACIMA_DA_MEDIA"
BELOW_MEAN = "ABAIXO_DA_MEDIA"
AT_MEAN = "NA_MEDIA"

CHANNELS = ("ecommerce", "loja_fisica")


def price_tier(price: Column, premium: float = 1000, medium: float = 500) -> Column:
    """PREMIUM above ``premium``, MEDIO above ``medium``, else BASICO (strict bounds)."""
    return (
        F.when(price > F.lit(Decimal(str(premium))), PREMIUM)
        .when(price > F.lit(Decimal(str(medium))), MEDIUM)
        .otherwise(BASIC)
    )


def customer_segment(revenue: Column, vip: float = 22000, top: float = 17000) -> Column:
    """VIP from ``vip``, TOP_TIER from ``top``, else REGULAR (inclusive bounds)."""
    return (
        F.when(revenue >= F.lit(Decimal(str(vip))), VIP)
        .when(revenue >= F.lit(Decimal(str(top))), TOP_TIER)
        .otherwise(REGULAR)
    )


def price_position(ours: Column, low: Column, mean: Column, high: Column) -> Column:
    """First match of: above max, below min, above mean, below mean, else at mean."""
    return (
        F.when(ours > high, DEARER_THAN_ALL)
        .when(ours < low, CHEAPER_THAN_ALL)
        .when(ours > mean, ABOVE_MEAN)
        .when(ours < mean, BELOW_MEAN)
        .otherwise(AT_MEAN)
    )


def is_suspicious_price(theirs: Column, ours: Column, ratio: str = "0.60") -> Column:
    """Quote strictly below ``ratio`` times our price, compared in decimal.

    NULL when our price is unknown, so an orphan quote neither passes nor fails.
    """
    return theirs < ours * F.lit(Decimal(ratio))


def is_registered(created_at: Column) -> Column:
    """The product has a registration time (a missing product has none)."""
    return created_at.isNotNull()


def sold_before_registration(sold_at: Column, created_at: Column) -> Column:
    """Strictly earlier than registration; false when either time is unknown."""
    return F.coalesce(sold_at < created_at, F.lit(False))


def label_unknown(col: Column, label: str) -> Column:
    """Replace NULL by ``label``."""
    return F.coalesce(col, F.lit(label))
