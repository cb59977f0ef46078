"""Decoding fixed-layout binary fields with built-in expressions.

Spark has no bit-cast from bytes to float, so IEEE 754 values are rebuilt
from sign, exponent and mantissa.  Every step is exact in double precision,
and the expressions stay in the JVM under whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_hex(b) -> Column:
    """Upper-case hex of a binary column (null stays null)."""
    return F.hex(_col(b))


def be_unsigned(b, pos: int, length: int) -> Column:
    """Big-endian unsigned integer of ``length`` (<= 7) bytes at 1-based ``pos``."""
    return F.conv(F.hex(F.substring(_col(b), pos, length)), 16, 10).cast("long")


def _pow2(e: Column) -> Column:
    return F.pow(F.lit(2.0), e.cast("double"))


def float32_from_bits(bits: Column) -> Column:
    """The float32 whose IEEE 754 bit pattern is ``bits`` (0 .. 2^32 - 1)."""
    sign = F.when(F.shiftright(bits, 31) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exp = F.shiftright(bits, 23).bitwiseAND(F.lit(0xFF))
    mant = bits.bitwiseAND(F.lit(0x7FFFFF)).cast("double")
    value = (
        F.when((exp == 255) & (mant == 0), sign * F.lit(float("inf")))
        .when(exp == 255, F.lit(float("nan")))
        .when(exp == 0, sign * mant * _pow2(F.lit(-149)))
        .otherwise(sign * (F.lit(1.0) + mant / F.lit(float(1 << 23))) * _pow2(exp - 127))
    )
    return value.cast("float")


def _swapped(digits, start: int, size: int) -> Column:
    """Hex digits of ``size`` bytes from 0-based byte ``start`` of a hex text, last byte first."""
    d = _col(digits)
    return F.concat(*[F.substring(d, 2 * (start + i) + 1, 2) for i in reversed(range(size))])


def le_bits32(digits, start: int) -> Column:
    """The 4 little-endian bytes from 0-based byte ``start`` of a hex text, as an
    unsigned bit pattern."""
    return F.conv(_swapped(digits, start, 4), 16, 10).cast("long")


def le_float32(b, pos: int) -> Column:
    """Little-endian float32 at 1-based ``pos``."""
    return float32_from_bits(le_bits32(F.hex(_col(b)), pos - 1))


def le_bits64(digits, start: int) -> Column:
    """The 8 little-endian bytes from 0-based byte ``start`` of a hex text, as
    a signed 64-bit pattern."""
    return F.conv(_swapped(digits, start, 8), 16, -10).cast("long")


def float64_from_bits(bits: Column) -> Column:
    """The float64 whose IEEE 754 bit pattern is ``bits``."""
    sign = F.when(bits < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    exp = F.shiftright(bits, 52).bitwiseAND(F.lit(0x7FF))
    mant = bits.bitwiseAND(F.lit((1 << 52) - 1)).cast("double")
    return (
        F.when((exp == 2047) & (mant == 0), sign * F.lit(float("inf")))
        .when(exp == 2047, F.lit(float("nan")))
        .when(exp == 0, sign * mant * _pow2(F.lit(-1074)))
        .otherwise(sign * (F.lit(1.0) + mant / F.lit(float(1 << 52))) * _pow2(exp - 1023))
    )


# One 32-bit Avro varint in upper-case hex: up to four bytes with the
# continuation bit, then one without it.
_VARINT = "(?:[89A-F].){0,3}[0-7].|(?:[89A-F].){4}0."


def zigzag_varints(b, count: int) -> Column:
    """The ints of a binary column that holds exactly ``count`` Avro int
    varints; null for any other bytes."""
    digits = F.hex(_col(b))

    def decode(part: Column) -> Column:
        packed = F.conv(F.rpad(part, 10, "0"), 16, 10).cast("long")
        groups = [F.shiftleft(F.shiftright(packed, 32 - 8 * i).bitwiseAND(F.lit(0x7F)), 7 * i) for i in range(5)]
        return reduce(add, groups)

    def signed(n: Column) -> Column:
        return F.shiftright(n, 1).bitwiseXOR(-n.bitwiseAND(F.lit(1)))

    parts = F.regexp_extract_all(digits, F.lit(f"({_VARINT})"), F.lit(1))
    whole = digits.rlike(f"^(?:{_VARINT}){{{count}}}$")
    return F.when(whole, F.transform(F.transform(parts, decode), signed))


def float32_hex(number) -> Column:
    """Upper-case hex of the four little-endian bytes of a float32."""
    value = _col(number).cast("float")
    size = F.abs(value.cast("double"))
    near = F.floor(F.log2(size))
    # The logarithm may be off by one next to a power of two.
    exp = near + F.when(size >= _pow2(near + 1), 1).when(size < _pow2(near), -1).otherwise(0)
    bits = (
        F.when(F.isnan(value), F.lit(0x7FC00000))
        .when(size == float("inf"), F.lit(0x7F800000))
        .when(size < 2.0**-126, (size * 2.0**149).cast("long"))
        .otherwise((exp + 127) * (1 << 23) + ((size / _pow2(exp) - 1) * float(1 << 23)).cast("long"))
    )
    # The sign of zero only shows in its text.
    sign = F.when(value.cast("string").startswith("-"), F.lit(1 << 31)).otherwise(F.lit(0))
    digits = F.lpad(F.hex(bits.cast("long") + sign), 8, "0")
    return F.concat(*[F.substring(digits, i, 2) for i in (7, 5, 3, 1)])
