"""Exact decimal arithmetic with rounding to two decimal places, half away from zero.

Each double is interpreted as its full decimal string representation, regardless of magnitude. It
is stored as a ``part`` struct: ``limbs`` holds six-digit integers, least significant first, and
``scale`` is the base-1,000,000 exponent of the lowest limb. Sums of parts are exact, so they do
not depend on row order or partitioning, and only the final result is rounded.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, expr, lit

MILLION = 1_000_000
# A double's string form has at most 18 digits, which may start at any offset within a limb.
NUM_LIMBS = 4


def rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide an integer by a positive integer, rounding to the nearest integer."""
    quotient = call_function("div", numerator, denominator)
    return quotient + call_function("div", numerator % denominator * 2, denominator)


def rounded_row_sum(*terms: str, divisor: int = 1) -> Column:
    """Sum finite doubles within a row, given as SQL expressions, then divide and round."""
    # Fast path with the same result: nearly all measurements have at most six decimal places.
    millionths = reduce(add, (expr(_to_millionths(term)) for term in terms))
    fast_path = rounded_quotient(millionths, lit(divisor * MILLION // 100)) / 100
    exact_sql = _let(
        "parts", _parse_decimal_parts(*terms), _sum_and_round("parts", f"{divisor}L")
    )
    return coalesce(fast_path, expr(f"nvl2({' + '.join(terms)}, {exact_sql}, NULL)"))


class ExactSum:
    """Exact sum or mean of a column's non-null values, using a two-stage aggregation.

    The first stage adds ``scale`` to the grouping keys and computes ``subtotal``, a limb-wise sum.
    The second computes ``total`` or ``mean`` from each group's subtotals (at most 110).
    """

    def __init__(self, column: str) -> None:
        self.column, self._part = column, f"{column}_part"

    def part(self) -> Column:
        """Return the helper column to add before the first aggregation."""
        millionths = _to_millionths(self.column)
        limbs = ", ".join(
            f"{millionths} DIV {MILLION**i} % {MILLION}" for i in range(NUM_LIMBS)
        )
        fast_path = f"named_struct('scale', -1L, 'limbs', array({limbs}))"
        use_fast_path = f"{self.column} IS NULL OR {millionths} IS NOT NULL"
        return expr(
            f"if({use_fast_path}, {fast_path}, {_parse_decimal_parts(self.column)}[0]) AS {self._part}"
        )

    def scale(self) -> Column:
        """Return the additional grouping key for the first aggregation."""
        return expr(f"{self._part}.scale AS {self.column}_scale")

    def subtotal(self) -> Column:
        """Return the first-stage aggregate: limb-wise sums and the non-null count."""
        limbs = ", ".join(f"sum({self._part}.limbs[{i}])" for i in range(NUM_LIMBS))
        return expr(
            f"""named_struct('scale', min({self._part}.scale), 'limbs', array({limbs}),
                'rows', count({self.column})) AS {self._part}"""
        )

    def total(self) -> Column:
        """Return the second-stage rounded sum; null if there are no values."""
        return self._divided_by("1L")

    def mean(self) -> Column:
        """Return the second-stage rounded mean; null if there are no values."""
        return self._divided_by(f"sum({self._part}.rows)")

    def _divided_by(self, divisor: str) -> Column:
        rounded = _sum_and_round(f"collect_list({self._part})", divisor)
        return expr(f"if(sum({self._part}.rows) > 0, {rounded}, NULL)")


def _to_millionths(value: str) -> str:
    """Build SQL that converts a value to integer millionths; null if precision would be lost."""
    scaled = f"rint({value} * {MILLION})"
    return f"if(abs({value}) < 1e9 AND {scaled} / {MILLION} = {value}, bigint({scaled}), NULL)"


def _parse_decimal_parts(*values: str) -> str:
    """Build SQL for an array of parts from each value's integer digits, fraction and exponent."""
    split_values = ", ".join(f"split(string({value}), '[.E]')" for value in values)
    exponent = "(int(coalesce(get(form, 2), '0')) - length(form[1]))"
    digits = f"concat(replace(form[0], '-'), form[1], repeat('0', pmod({exponent}, 6)))"
    return f"""transform(array({split_values}), form -> named_struct(
        'scale', floor({exponent} / 6),
        'limbs', transform(sequence(1, {NUM_LIMBS}), place -> if(form[0] LIKE '-%', -1L, 1L)
            * bigint(substr(lpad({digits}, {6 * NUM_LIMBS}, '0'), -6 * place, 6)))))"""


def _sum_and_round(parts: str, divisor: str) -> str:
    """Build SQL that sums parts with carry propagation, divides and rounds to two decimal places.

    Rounding adds ``0.005 * divisor`` to the magnitude before dividing, then truncates.
    """
    min_scale = f"least(array_min({parts}.scale), -1L)"
    max_scale = f"greatest(array_max({parts}.scale), 0L) + {NUM_LIMBS + 3}L"
    limb_sums = f"""transform(sequence({min_scale}, {max_scale}),
        place -> aggregate({parts}, 0L, (limb, part) ->
            limb + coalesce(get(part.limbs, int(place - part.scale)), 0L)))"""
    is_negative = (
        f"""aggregate(columns, 0L, (carry, limb) -> {_carry("carry + limb")}) < 0L"""
    )
    rounding_offset = f"if(bigint(place) + {min_scale} = -1L, {divisor} * 5000L, 0L)"
    magnitude = f"""aggregate(transform(columns, (limb, place) -> direction * limb + {rounding_offset}),
        named_struct('carry', 0L, 'limbs', CAST(array() AS ARRAY<BIGINT>)),
        (low, limb) -> named_struct('carry', {_carry("low.carry + limb")},
            'limbs', concat(array(pmod(low.carry + limb, {MILLION}L)), low.limbs))).limbs"""
    hundredths = f"""aggregate({magnitude}, named_struct('rest', 0L, 'digits', ''),
        (high, limb) -> named_struct('rest', (high.rest * {MILLION}L + limb) % {divisor}, 'digits',
            high.digits || lpad(string((high.rest * {MILLION}L + limb) DIV {divisor}), 6, '0')),
        high -> left(high.digits, length(high.digits) + 6 * int({min_scale}) + 2))"""
    signed_result = f"direction * double({hundredths} || 'E-2') + 0D"
    return _let(
        "columns",
        limb_sums,
        _let("direction", f"if({is_negative}, -1L, 1L)", signed_result),
    )


def _carry(total: str) -> str:
    return f"({total} - pmod({total}, {MILLION}L)) DIV {MILLION}L"


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"
