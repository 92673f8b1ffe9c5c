"""Test SQL decimal arithmetic against Python fractions, including values that doubles cannot represent exactly."""

import itertools
import operator
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from feedweir.functions import decimals
from tests.helpers import create_lines_df, collect_rows

MANTISSAS = [
    *(
        "0",
        "0.0",
        "0.000",
        "1",
        "2",
        "2.0",
        "7",
        "10",
        "100",
        "100.0",
        "4.35",
        "0.05",
        "0.3",
        "273.15",
        "27315",
    ),
    *(
        "100.00000000000000000001",
        "99.99999999999999999999",
        "273.1500000000000000001",
        "0.0000000000000000000001",
    ),
    *(
        "9007199254740992",
        "9007199254740993",
        "9223372036854775807",
        "9223372036854775808",
        "1" + "0" * 60 + "5",
    ),
    "0." + "0" * 400 + "1",
]
EXPONENTS = ["", "e0", "E+2", "e-2", "e-01", "e18", "e400", "e-400"]
NUMBERS = [
    "".join(parts) for parts in itertools.product(["", "-"], MANTISSAS, EXPONENTS)
]
BOUNDS = [
    "0",
    "100",
    "-273.15",
    "9007199254740993",
    "1e400",
    "-1e400",
    "1e-400",
    "-2e-400",
    "0.1",
]


def evaluate(spark, expressions):
    results = collect_rows(
        create_lines_df(spark, NUMBERS).selectExpr("raw", *expressions)
    )
    return [(Fraction(text), values) for text, *values in results]


@pytest.mark.parametrize(
    ("symbol", "holds"), [("<", operator.lt), (">=", operator.ge), ("=", operator.eq)]
)
def test_compare(spark, symbol, holds):
    for number, results in evaluate(
        spark, [decimals.compare("raw", symbol, Decimal(bound)) for bound in BOUNDS]
    ):
        assert results == [holds(number, Fraction(bound)) for bound in BOUNDS], number


def test_is_multiple(spark):
    divisors = [
        "1",
        "2",
        "5",
        "0.05",
        "0.1",
        "7",
        "1024",
        "1e2",
        "1e-400",
        "0.000128",
        "9" * 36,
    ]
    for number, results in evaluate(
        spark, [decimals.is_multiple("raw", Decimal(divisor)) for divisor in divisors]
    ):
        assert results == [
            number % Fraction(divisor) == 0 for divisor in divisors
        ], number


def test_integer_part(spark):
    for number, (actual,) in evaluate(spark, [decimals.integer_part("raw")]):
        assert actual == (
            int(number) if -(2**63) <= int(number) < 2**63 else None
        ), number


def test_normal_forms_match_iff_numbers_are_equal(spark):
    forms_by_number = defaultdict(set)
    expressions = [
        decimals.normal_form("raw"),
        decimals.constant_normal_form(Decimal("-4.350")),
        decimals.constant_normal_form(0),
    ]
    for number, (form, *constants) in evaluate(spark, expressions):
        forms_by_number[number].add(form)
    assert all(len(forms) == 1 for forms in forms_by_number.values())
    assert len(set.union(*forms_by_number.values())) == len(forms_by_number)
    assert [forms_by_number[Fraction("-4.35")], forms_by_number[0]] == [
        {constant} for constant in constants
    ]
