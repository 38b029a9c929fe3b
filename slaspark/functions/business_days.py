"""Holiday-aware business-day arithmetic as native column expressions.

A business day is a Monday to Friday that is not a holiday. With ``x`` the
day number since 1970-01-01 (a Thursday), the number of Monday-to-Friday days
before ``x`` counted from a fixed Monday is::

    weekdays_before(x) = 5 * floor((x + 3) / 7) + least((x + 3) mod 7, 5)

and subtracting the number of weekday holidays before ``x`` gives a
business-day index ``B(x)``.  The business days in the half-open range
``[a, b)`` are then ``B(b) - B(a)``; a reversed range counts ``(b, a]``
negatively, which is ``B(b + 1) - B(a + 1)``.  Nothing is exploded per day,
so the cost per ticket is constant.

Holidays enter as a bitmap: blocks of 32 days from the first holiday on, each with
the holidays before the block and one bit per day in it.  A date is looked up with
its block clamped to the calendar's span and its earlier bits counted, so the lookup
takes constant time inside whole-stage code generation and needs no join.  Dates have
four-digit years, which bounds the blocks at about 115,000 for any calendar.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slaspark.functions.dates import floor_div, is_weekday

BLOCK_DAYS = 32


def weekdays_before(x: Column) -> Column:
    """Monday-to-Friday days before day number ``x``, from a fixed Monday origin."""
    shifted = x + F.lit(3)
    return F.lit(5) * floor_div(shifted, 7) + F.least(F.pmod(shifted, F.lit(7)), F.lit(5))


def _long_array(values: list[int]) -> Column:
    """A constant array, given to Spark as one text: element by element takes seconds for long ones."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


@dataclass(frozen=True)
class BusinessCalendar:
    """Weekday holidays as one bitmap per block of days, from the block numbered ``first_block`` on."""

    first_block: int = 0
    bitmaps: tuple[int, ...] = ()

    @classmethod
    def from_holidays(cls, holidays: DataFrame, date_col: str = "holiday") -> "BusinessCalendar":
        """Build from a DataFrame of holiday dates; weekend, repeated and null dates are ignored."""
        day = F.unix_date(date_col)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(BLOCK_DAYS)))
        blocks = holidays.where(is_weekday(date_col)).groupBy(floor_div(day, BLOCK_DAYS).alias("block")).agg(F.bit_or(bit).alias("bitmap"))
        found = {row["block"]: row["bitmap"] for row in blocks.collect()}
        if not found:
            return cls()
        first = min(found)
        return cls(first, tuple(found.get(block, 0) for block in range(first, max(found) + 1)))

    @property
    def holidays(self) -> int:
        return sum(bitmap.bit_count() for bitmap in self.bitmaps)

    def holidays_before(self, x: Column) -> Column:
        """Weekday holidays strictly before day number ``x``."""
        if not self.bitmaps:
            return F.lit(0).cast("long")
        # An empty block at either end stands for all days outside the span.
        bitmaps = [0, *self.bitmaps, 0]
        before = list(accumulate((bitmap.bit_count() for bitmap in bitmaps), initial=0))[:-1]
        block = floor_div(x, BLOCK_DAYS) - F.lit(self.first_block - 2)  # element_at counts from 1
        block = F.least(F.greatest(block, F.lit(1)), F.lit(len(bitmaps))).cast("int")
        earlier = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(x, F.lit(BLOCK_DAYS)).cast("int")) - F.lit(1)
        in_block = F.bit_count(F.element_at(_long_array(bitmaps), block).bitwiseAND(earlier))
        return F.element_at(_long_array(before), block) + in_block

    def business_index(self, x: Column) -> Column:
        """``B(x)``: business days before day number ``x`` from a fixed origin."""
        return weekdays_before(x) - self.holidays_before(x)

    def business_day(self, index: Column) -> Column:
        """The day number of the business day whose ``business_index`` is ``index``.

        It is the weekday that comes after as many more weekdays as there are holidays
        before it.  Those are the holidays whose own index is not greater; they are looked
        up by blocks of indexes, as in ``holidays_before``.
        """
        bits = ((i, bit) for i, bitmap in enumerate(self.bitmaps) for bit in range(BLOCK_DAYS) if bitmap >> bit & 1)
        monday_based = [(self.first_block + i) * BLOCK_DAYS + bit + 3 for i, bit in bits]
        indexes = [5 * (day // 7) + min(day % 7, 5) - earlier for earlier, day in enumerate(monday_based)]
        weekdays = index.cast("long")
        if indexes:
            first = indexes[0] // BLOCK_DAYS
            # An empty block at either end stands for all indexes outside the span.
            blocks: list[list[int]] = [[] for _ in range(first, indexes[-1] // BLOCK_DAYS + 3)]
            for i in indexes:
                blocks[i // BLOCK_DAYS - first + 1].append(i)
            block = F.least(F.greatest(floor_div(weekdays, BLOCK_DAYS) - F.lit(first - 1), F.lit(0)), F.lit(len(blocks) - 1)).cast("int")
            in_block = F.split(F.get(F.split(F.lit("|".join(",".join(map(str, held)) for held in blocks)), "[|]", -1), block), ",")
            near = F.filter(in_block, lambda i: (i != "") & (i.cast("long") <= index))
            weekdays = weekdays + F.get(_long_array(list(accumulate(map(len, blocks), initial=0))), block) + F.size(near)
        return floor_div(weekdays, 5) * F.lit(7) + F.pmod(weekdays, F.lit(5)) - F.lit(3)

    def with_business_days(self, df: DataFrame, start: str, end: str, out: str = "business_days") -> DataFrame:
        """Add the signed business days from ``start`` to ``end`` (both date columns).

        Counts business days ``d`` with ``start <= d < end``; when ``end`` precedes
        ``start`` the result is minus the count over ``end < d <= start``.
        """
        shift = F.when(F.col(end) < F.col(start), F.lit(1)).otherwise(F.lit(0))
        a, b = F.unix_date(F.col(start)) + shift, F.unix_date(F.col(end)) + shift
        return df.withColumn(out, (self.business_index(b) - self.business_index(a)).cast("long"))
