"""Order amount calculations based on quantity, unit price and discount."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import rint

from martwright.functions.cleaning import as_column


def round_to_cents(amount: Column) -> Column:
    """Round an amount to cents using half-even rounding, to match the order systems."""
    return rint(amount * 100) / 100


def apply_discount(gross: Column | str, discount_rate: Column | str) -> Column:
    """Apply the discount rate to ``gross`` without rounding."""
    return as_column(gross) * (1 - as_column(discount_rate))


def gross_amount(quantity: Column | str, unit_price: Column | str) -> Column:
    """Return the billed amount before discount, rounded to cents."""
    return round_to_cents(as_column(quantity) * as_column(unit_price))


def net_amount(gross: Column | str, discount_rate: Column | str) -> Column:
    """Return the billed amount after discount, rounded to cents."""
    return round_to_cents(apply_discount(gross, discount_rate))
