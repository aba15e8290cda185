"""Helpers for operators implemented with native Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. A higher-order function would re-evaluate it per element."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def positions(count: Column) -> Column:
    """Return the integers from 1 to ``count``, or an empty array if ``count`` is less than 1."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Appending to an array copies it, so the values are scanned in blocks and each block's carry is applied afterwards.
    """

    def scan(items: Column) -> Column:
        """Return 0 followed by the accumulated result after each item."""
        return F.aggregate(
            items,
            F.array(F.lit(0)),
            lambda acc, item: F.array_append(acc, combine(F.element_at(acc, -1), item)),
        )

    def propagate_carries(blocks: Column) -> Column:
        def apply_carry(block: Column, carry: Column) -> Column:
            return F.transform(
                F.slice(block, 2, F.array_size(block)),
                lambda value: combine(carry, value),
            )

        carries = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return F.flatten(
            F.zip_with(blocks, F.slice(carries, 1, F.array_size(blocks)), apply_carry)
        )

    def scan_in_blocks(items: Column) -> Column:
        block_size = F.sqrt(F.array_size(items)).cast("int") + 1
        num_blocks = F.ceil(F.array_size(items) / block_size).cast("int")
        blocks = F.transform(
            positions(num_blocks),
            lambda i: scan(F.slice(items, (i - 1) * block_size + 1, block_size)),
        )
        return let(blocks, propagate_carries)

    return let(values, scan_in_blocks)
