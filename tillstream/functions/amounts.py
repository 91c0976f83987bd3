"""Exact, overflow-safe arithmetic for monetary amounts.

The product of two 64-bit integers has up to 38 digits, so amounts and totals use decimals of that precision. They
are cast to double or long only on output. A total that overflows the output type becomes null, so it neither
produces an incorrect value nor fails the job for all other totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL_PRECISION = 38
EXACT_DECIMAL_TYPE = f"decimal({DECIMAL_PRECISION},0)"


def multiply_exact(quantity: Column, unit_price: Column) -> Column:
    """Multiply two 64-bit integers exactly, falling back to slower decimal arithmetic on overflow."""
    decimal_product = quantity.cast("decimal(19,0)") * unit_price.cast("decimal(19,0)")
    return F.coalesce(
        F.try_multiply(quantity, unit_price).cast(EXACT_DECIMAL_TYPE), decimal_product
    )


def cast_amounts_to_long(df: DataFrame) -> DataFrame:
    """Cast every `EXACT_DECIMAL_TYPE` column to long. Values that overflow become null."""
    return df.withColumns(
        {
            name: F.col(name).try_cast("long")
            for name, dtype in df.dtypes
            if dtype == EXACT_DECIMAL_TYPE
        }
    )
