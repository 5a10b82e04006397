"""Pricing expressions based on the built-in menu."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price per cup. Products that are not on the menu cost 0. The prices are multiples of 0.5,
# so totals and their sums are exact as doubles.
MENU_PRICES = {"pour": 2.50, "latte": 4.50, "mocha": 5.00}


def menu_price(product_col: str) -> Column:
    """Return the unit price, or null for a product that is not on the menu."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {price}D" for name, price in MENU_PRICES.items()
    )
    return F.expr(f"CASE {product_col} {when_clauses} END")


def menu_total(product_col: str, quantity_col: str) -> Column:
    """Return price times quantity (null if quantity is null), or 0 for a product not on the menu."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {price}D * {quantity_col}"
        for name, price in MENU_PRICES.items()
    )
    return F.expr(f"CASE {product_col} {when_clauses} ELSE 0 END")


def web_total() -> Column:
    """Return the total of a web order at menu prices."""
    return menu_total("coffee", "num_ordered")
