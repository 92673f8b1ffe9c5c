"""Exact arithmetic on JSON numbers with arbitrary precision and exponent.

Most functions take a SQL expression for the text of a valid JSON number and return SQL. A number is
represented as ``sign * 0.digits * 10 ** magnitude``, where ``digits`` has no leading or trailing zeros.
For zero, ``digits`` is empty and the magnitude is undefined.
"""

from __future__ import annotations

from decimal import MAX_EMAX, Decimal
from typing import NamedTuple

from feedweir.functions.sql import case_when, let, without_codegen, fresh_variable

# Decimals of up to 15 significant digits map to distinct doubles within this magnitude range.
_DOUBLE_DIGITS = 15
_DOUBLE_MAGNITUDE = 300
_BIGINT_DIGITS = 19

# Maximum divisor precision for ``is_multiple``: a remainder times ten must still fit DECIMAL(38, 0).
MAX_DIVISOR_DIGITS = 36


class DecimalParts(NamedTuple):
    sign: int
    digits: str
    magnitude: int

    @property
    def fits_double(self) -> bool:
        return (
            len(self.digits) <= _DOUBLE_DIGITS
            and abs(self.magnitude) <= _DOUBLE_MAGNITUDE
        )


def decompose_decimal(number: Decimal | int) -> DecimalParts:
    negative, digit_values, exponent = Decimal(number).as_tuple()
    digits = "".join(map(str, digit_values)).lstrip("0")
    if not digits:
        return DecimalParts(0, "", 0)
    return DecimalParts(
        -1 if negative else 1, digits.rstrip("0"), len(digits) + exponent
    )


def parse_decimal(text: str) -> Decimal:
    """Parse a JSON number, clamping the exponent so that it fits in a ``Decimal``."""
    mantissa, _, exponent = text.lower().partition("e")
    limit = MAX_EMAX // 2
    return Decimal(f"{mantissa}e{max(-limit, min(Decimal(exponent or 0), limit))}")


def divides(divisor: Decimal | int, number: Decimal) -> bool:
    """Check whether ``number / divisor`` is an integer, for constants of arbitrary precision."""
    (_, digits, magnitude), (_, divisor_digits, divisor_magnitude) = decompose_decimal(
        number
    ), decompose_decimal(divisor)
    zeros = magnitude - len(digits) - divisor_magnitude + len(divisor_digits)
    modulus = int(Decimal(divisor_digits))
    return not digits or (
        zeros >= 0 and int(Decimal(digits)) * pow(10, zeros, modulus) % modulus == 0
    )


def _is_safe_to_cast(number: str) -> str:
    """Check whether the number has no exponent and is short enough to cast without precision loss."""
    return f"(octet_length({number}) <= {_DOUBLE_DIGITS} AND NOT (contains({number}, 'e') OR contains({number}, 'E')))"


def _sign(number: str) -> str:
    return f"signum(double(regexp_replace({number}, '[eE].*|[.]', '')))"


def _digits(number: str) -> str:
    return f"btrim(regexp_replace({number}, '[eE].*|[-.]', ''), '0')"


def _magnitude(number: str) -> str:
    integer_digits = f"length(regexp_extract({number}, '^-?([1-9][0-9]*)'))"
    leading_zeros = f"length(regexp_extract({number}, '^-?0[.](0*)'))"
    exponent = f"double(regexp_extract({number}, '[eE](.*)') || '.0')"
    return f"({integer_digits} - {leading_zeros} + {exponent})"


def compare(number: str, operator: str, bound: Decimal | int) -> str:
    """Return SQL that evaluates ``number <operator> bound`` exactly.

    Rounding to double is monotonic, so digits only need comparing when both sides round to the same value.
    """
    sign, digits, magnitude = parts = decompose_decimal(bound)
    rounded = f"double({number})"
    rounded_bound = f"double('{bound}')"
    is_ambiguous = f"{rounded} = {rounded_bound}"
    if sign != 0 and parts.fits_double:
        is_ambiguous = f"octet_length({number}) > {_DOUBLE_DIGITS} AND {is_ambiguous}"

    sort_keys = [
        f"({_magnitude(number)}, {_digits(number)})",
        f"({magnitude}D, '{digits}')",
    ]
    abs_comparison = f" {operator} ".join(
        reversed(sort_keys) if sign < 0 else sort_keys
    )
    sign_comparison = f"{_sign(number)} {operator} {sign}"
    if sign == 0:
        exact = sign_comparison
    elif float(Decimal(bound)) == 0:
        # Only a bound that underflows to zero can round to the same double as a number with a different sign.
        exact = f"IF({_sign(number)} = {sign}, {abs_comparison}, {sign_comparison})"
    else:
        exact = abs_comparison
    return f"IF({is_ambiguous}, {without_codegen(exact)}, {rounded} {operator} {rounded_bound})"


def is_multiple(number: str, divisor: Decimal | int) -> str:
    """Return SQL that checks whether ``number / divisor`` is an integer."""
    _, divisor_digits, magnitude = decompose_decimal(divisor)
    modulus = int(divisor_digits)

    def is_divisible(digits: str) -> str:
        zeros = f"({_magnitude(number)} - length({digits}) - ({magnitude - len(divisor_digits)}D))"
        if modulus == 1:
            return f"({digits} = '' OR {zeros} >= 0)"
        # Cap the padding: zeros only add factors of 2 and 5, and the modulus has fewer of those than its bit length.
        padded = f"{digits} || repeat('0', int(least({zeros}, {modulus.bit_length()})))"
        acc, digit = fresh_variable(), fresh_variable()
        remainder = (
            f"aggregate(split({padded}, ''), CAST(0 AS DECIMAL(38, 0)), ({acc}, {digit}) ->"
            f" CAST(({acc} * 10 + int({digit})) % {modulus}BD AS DECIMAL(38, 0)))"
        )
        return case_when(
            [(f"{digits} = ''", "true"), (f"{zeros} < 0", "false")], f"{remainder} = 0"
        )

    digitwise_check = let(_digits(number), is_divisible)
    if max(magnitude, len(divisor_digits) - magnitude) > _DOUBLE_DIGITS:
        return digitwise_check
    decimal_type = f"DECIMAL({2 * _DOUBLE_DIGITS}, {_DOUBLE_DIGITS})"
    return f"IF({_is_safe_to_cast(number)}, CAST({number} AS {decimal_type}) % CAST('{divisor}' AS {decimal_type}) = 0, {digitwise_check})"


def integer_part(number: str) -> str:
    """Truncate the number toward zero to a BIGINT, or return NULL on overflow."""
    length = f"int(least(greatest({_magnitude(number)}, 0), {_BIGINT_DIGITS + 1}))"
    return f"try_cast(IF(startswith({number}, '-'), '-0', '0') || rpad({_digits(number)}, {length}, '0') AS BIGINT)"


def normal_form(number: str) -> str:
    """Return a canonical string shared by equal numbers, such as 2, 2.0 and 20e-1."""
    as_double = f"string(double({number}) + 0)"

    def canonicalize(digits: str) -> str:
        magnitude = _magnitude(number)
        fits_double = f"{digits} = '' OR length({digits}) <= {_DOUBLE_DIGITS} AND abs({magnitude}) <= {_DOUBLE_MAGNITUDE}"
        return f"IF({fits_double}, {as_double}, {_format_normal_form(_sign(number), digits, magnitude)})"

    return f"IF({_is_safe_to_cast(number)}, {as_double}, {let(_digits(number), canonicalize)})"


def constant_normal_form(number: Decimal | int) -> str:
    """Return the ``normal_form`` of a Python constant."""
    parts = decompose_decimal(number)
    if parts.fits_double:
        return f"string(double('{number}') + 0)"
    return _format_normal_form(
        f"{parts.sign}D", f"'{parts.digits}'", f"{parts.magnitude}D"
    )


def _format_normal_form(sign: str, digits: str, magnitude: str) -> str:
    return f"concat(string({sign}), '*0.', {digits}, '*10^', string({magnitude}))"
