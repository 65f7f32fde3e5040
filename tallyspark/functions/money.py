"""Money expressions.

Prices are held as exact decimals, so line amounts and their sums are exact
and do not depend on the order in which partitions are added up.  Results
are rounded half away from zero and reported as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Up to 14 whole and 10 fractional digits.  Times a quantity of up to 13 digits
# that is the widest product a decimal holds exactly; beyond it Spark raises an
# error instead of reporting a wrong amount.
PRICE = T.DecimalType(24, 10)
QUANTITY = T.DecimalType(13, 0)


def price(col: Column | str) -> Column:
    """A price (double with two decimals, or decimal text) as an exact decimal."""
    col = F.col(col) if isinstance(col, str) else col
    return col.cast(PRICE)


def amount(unit_price: Column | str, quantity: Column | str) -> Column:
    """Exact line amount: price times quantity."""
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return price(unit_price) * quantity.cast(QUANTITY)


def rounded(col: Column | str, scale: int = 2) -> Column:
    """Round half away from zero and report as a double."""
    col = F.col(col) if isinstance(col, str) else col
    return F.round(col, scale).cast(T.DoubleType())
