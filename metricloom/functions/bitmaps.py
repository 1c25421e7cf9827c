"""Bitmaps for sets of mostly consecutive integers, stored as one 64-bit word per row."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright


def word_index(col_name: str) -> Column:
    """Return the index of the 64-bit word that contains an integer's bit."""
    return shiftright(col_name, 6)


def bit_mask(col_name: str) -> Column:
    return expr(f"shiftleft(1L, int({col_name} & 63))")
