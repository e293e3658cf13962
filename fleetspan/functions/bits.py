"""Bitmask helpers for storing sets of positions from 0 to 63, such as days, in one integer."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit

MASK_BITS = 64


def shift_left(mask: Column, num_bits: Column) -> Column:
    """Like ``F.shiftleft``, but take the shift amount from a column."""
    return call_function("shiftleft", mask.cast("bigint"), num_bits.cast("int"))


def shift_right(mask: Column, num_bits: Column) -> Column:
    """Like ``F.shiftrightunsigned``, but take the shift amount from a column."""
    return call_function("shiftrightunsigned", mask, num_bits.cast("int"))


def single_bit(position: Column) -> Column:
    """Return a mask with only the bit at ``position`` set."""
    return shift_left(lit(1), position)


def bit_range_mask(first: Column, last: Column) -> Column:
    """Return a mask with bits ``first`` through ``last`` set. The range must not be empty."""
    return shift_left(
        shift_right(lit(-1).cast("bigint"), MASK_BITS - 1 - last + first), first
    )


def select_bits(mask: Column, positions: Iterable[int]) -> Column:
    """Return ``mask`` with all bits outside ``positions`` cleared."""
    return mask.bitwiseAND(sum(1 << position for position in positions))
