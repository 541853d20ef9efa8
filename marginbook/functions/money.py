"""Types, arithmetic, parsing and formatting for exact decimal amounts.

Spark reduces the scale whenever a result might exceed 38 digits of precision, which happens
even when adding two ``decimal(38,18)`` values. These helpers preserve the full scale.
Overflow yields null, so one account's amounts never fail the job for all accounts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from marginbook.functions.columns import as_column, reusable

SIZE_TYPE = DecimalType(20, 10)
PRICE_TYPE = DecimalType(17, 8)
MONEY_TYPE = DecimalType(38, 18)
QUANTITY_TYPE = DecimalType(38, 10)
POSITION_TYPE = DecimalType(38, 8)

_INTEGER_TYPE = DecimalType(38, 0)
# Amounts up to this magnitude are not split: MONEY_TYPE can hold the sum of 10 ** 12 of them.
_FAST_PATH_LIMIT = 10**8

_DIGITS = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *+[+-]?{_DIGITS} *+\z"
_EXPONENT_NUMBER = rf"\A *+[+-]?{_DIGITS}[eE][+-]?0*[0-9]{{1,4}} *+\z"
# Matches a zero mantissa with any exponent, or an exponent so negative the value rounds to zero.
_ZERO_OR_UNDERFLOW_NUMBER = rf"\A *+[+-]?(?:(?:0++\.?+0*+|\.0++)[eE][+-]?[0-9]++|{_DIGITS}[eE]-0*+[0-9]{{5,}}+) *+\z"


@reusable
def read_number(text: Column | str, kind: DecimalType = MONEY_TYPE) -> Column:
    """Parse ``-12.5`` or ``5e-05``, rounding half up. Invalid input and overflow yield null."""
    text = as_column(text)
    number = text.try_cast(kind)
    return (
        F.when(text.rlike(_PLAIN_NUMBER), number)
        .when(text.rlike(_ZERO_OR_UNDERFLOW_NUMBER), zero(kind))
        .when(text.rlike(_EXPONENT_NUMBER), number)
    )


def format_decimal(number: Column | str) -> Column:
    """Format a decimal in plain notation without trailing zeros. Its scale must be positive."""
    return F.rtrim(
        F.rtrim(as_column(number).try_cast("string"), F.lit("0")), F.lit(".")
    )


@reusable
def zero(kind: DecimalType = MONEY_TYPE) -> Column:
    return F.lit(0).cast(kind)


@dataclass(frozen=True, eq=False)
class WideDecimal:
    """An exact amount of any magnitude, split into integer ``whole`` and remainder ``rest``.

    The parts are summed separately and cannot overflow in any row order, so only the final result
    must fit a type. Small amounts use only ``rest``, avoiding a second addition. A null ``rest``
    represents a null amount.
    """

    whole: Column
    rest: Column

    @staticmethod
    @reusable
    def of(amount: Column | str) -> WideDecimal:
        amount = as_column(amount)
        is_large = (amount > _FAST_PATH_LIMIT) | (amount < -_FAST_PATH_LIMIT)
        rest = F.when(is_large, F.pmod(amount, 1).cast(MONEY_TYPE)).otherwise(
            amount.try_cast(MONEY_TYPE)
        )
        return WideDecimal(F.when(is_large, F.floor(amount).cast(_INTEGER_TYPE)), rest)

    @staticmethod
    @reusable
    def named(name: str) -> WideDecimal:
        """Reference the amount stored in the columns produced by ``columns(name)``."""
        return WideDecimal(F.col(f"{name}_whole"), F.col(f"{name}_rest"))

    def columns(self, name: str) -> list[Column]:
        return [self.whole.alias(f"{name}_whole"), self.rest.alias(f"{name}_rest")]

    def where(self, condition: Column) -> WideDecimal:
        return WideDecimal(F.when(condition, self.whole), F.when(condition, self.rest))

    def otherwise(self, other: WideDecimal) -> WideDecimal:
        """Coalesce this amount with ``other``."""
        whole = F.when(self.rest.isNull(), other.whole).otherwise(self.whole)
        return WideDecimal(whole, F.coalesce(self.rest, other.rest))

    def negated_unless(self, keep_sign: Column) -> WideDecimal:
        whole = F.when(keep_sign, self.whole).otherwise(0 - self.whole)
        return WideDecimal(
            whole, F.when(keep_sign, self.rest).otherwise(negate(self.rest))
        )

    def summed(self, over: WindowSpec | None = None) -> WideDecimal:
        """Aggregate function: sum the non-null amounts, returning 0 if there are none."""
        whole, rest = F.sum(self.whole), F.sum(self.rest)
        if over is not None:
            whole, rest = whole.over(over), rest.over(over)
        return WideDecimal(whole, F.coalesce(rest, zero()))

    def narrowed(self, kind: DecimalType = MONEY_TYPE) -> Column:
        """Convert to the given decimal type, rounding half to even. Overflow yields null."""
        scale_factor = 10**kind.scale
        floor = self.whole + F.floor(self.rest)
        frac_units = (F.bround(F.pmod(self.rest, 1), kind.scale) * scale_factor).cast(
            "long"
        )
        # Start from the integer closer to zero so no intermediate value is larger than the result.
        carry = (floor < 0).cast("long")
        unscaled = F.try_add(
            F.try_multiply(floor + carry, F.lit(scale_factor)),
            frac_units - carry * scale_factor,
        )
        fast_path = (
            self.rest
            if kind == MONEY_TYPE
            else F.bround(self.rest, kind.scale).try_cast(kind)
        )
        return F.when(self.whole.isNull(), fast_path).otherwise(
            _from_unscaled(unscaled, kind)
        )


@reusable
def narrowed(name: str, kind: DecimalType = MONEY_TYPE) -> Column:
    """Convert the ``WideDecimal`` stored under ``name`` to a single decimal column."""
    return WideDecimal.named(name).narrowed(kind)


@reusable
def is_too_high(name: str) -> Column:
    """Check whether a column is null due to positive overflow of the same-named ``WideDecimal``."""
    return (F.col(name).isNull() & (WideDecimal.named(name).whole > 0)).eqNullSafe(True)


@reusable
def sum_or_zero(amount: Column | str, kind: DecimalType = MONEY_TYPE) -> Column:
    """Aggregate function: return the exact sum of non-null amounts, 0 if none, null on overflow."""
    return WideDecimal.of(amount).summed().narrowed(kind)


def _apply_preserving_scale(
    operation: Callable[[Column, Column], Column],
    left: Column,
    right: Column,
    kind: DecimalType,
) -> Column:
    operand_type = DecimalType(min(kind.precision, 37), kind.scale)
    exact = operation(left.try_cast(operand_type), right.try_cast(operand_type))
    # Fall back to unscaled integer arithmetic when an operand uses all 38 digits.
    unscaled = operation(_to_unscaled(left, kind), _to_unscaled(right, kind))
    return F.coalesce(exact.try_cast(kind), _from_unscaled(unscaled, kind))


def _to_unscaled(amount: Column, kind: DecimalType) -> Column:
    return F.replace(amount.try_cast(kind).try_cast("string"), F.lit(".")).cast(
        _INTEGER_TYPE
    )


def _from_unscaled(unscaled: Column, kind: DecimalType) -> Column:
    return F.concat(unscaled, F.lit(f"E-{kind.scale}")).try_cast(kind)


@reusable
def add(
    left: Column | str, right: Column | str, kind: DecimalType = MONEY_TYPE
) -> Column:
    return _apply_preserving_scale(F.try_add, as_column(left), as_column(right), kind)


@reusable
def subtract(
    left: Column | str, right: Column | str, kind: DecimalType = MONEY_TYPE
) -> Column:
    return _apply_preserving_scale(
        F.try_subtract, as_column(left), as_column(right), kind
    )


@reusable
def negate(amount: Column | str) -> Column:
    """Negate a money value at full precision; Spark's unary minus keeps only 34 digits."""
    amount = as_column(amount)
    negated_text = F.replace(
        F.concat(F.lit("-"), amount.try_cast("string")), F.lit("--")
    )
    negated = negated_text.try_cast(MONEY_TYPE)
    return F.when(amount.between(-(10**16), 10**16), -amount).otherwise(negated)


def absolute(amount: Column | str) -> Column:
    """Return the absolute value at full precision; Spark's ``abs`` keeps only 34 digits."""
    return F.when(as_column(amount) < 0, negate(amount)).otherwise(as_column(amount))


@reusable
def round_half_even(amount: Column | str, kind: DecimalType) -> Column:
    return F.bround(amount, kind.scale).cast(kind)


def notional_value(quantity: Column | str, price: Column | str) -> Column:
    """Multiply quantity by price exactly, even for positions larger than any single fill."""
    quantity = as_column(quantity)
    price = as_column(price)
    whole_units = quantity.cast(DecimalType(20, 0))
    fraction = subtract(quantity, whole_units, QUANTITY_TYPE).cast(SIZE_TYPE)
    return add((whole_units * price).try_cast(MONEY_TYPE), fraction * price)
