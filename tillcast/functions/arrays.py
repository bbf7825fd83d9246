"""Spark SQL expression builders for time series stored as arrays.

These return SQL strings rather than ``Column`` objects because a feature DataFrame has hundreds of them, and parsing
one expression is many times faster than building the same tree call by call from Python.
"""

from collections.abc import Iterable

from tillcast.functions.dates import DayRange


def sum_expressions(terms: Iterable[str]) -> str:
    """Return the sum of several SQL expressions."""
    return f"({' + '.join(terms)})"


def total(values: str, zero: str = "0D") -> str:
    """Sum the elements of an array; ``zero`` determines the result type."""
    return f"aggregate({values}, {zero}, (acc, x) -> acc + x)"


def decayed_sum(values: str, decay: float) -> str:
    """Return an exponentially weighted sum: the last element has weight 1, each earlier one ``decay`` times the next."""
    return f"aggregate({values}, 0D, (acc, x) -> acc * {decay}D + x)"


def squared_distance(values: str, centre: str) -> str:
    """Return the sum of squared deviations of an array's elements from ``centre``."""
    return f"aggregate({values}, 0D, (acc, x) -> acc + pow(x - {centre}, 2))"


def sorted_median(sorted_values: str, length: int) -> str:
    """Return the median of a sorted array of known length."""
    if length % 2:
        return f"{sorted_values}[{length // 2}]"
    return f"({sorted_values}[{length // 2 - 1}] + {sorted_values}[{length // 2}]) / 2"


def to_bitstring(values: str) -> str:
    """Encode an array as a bitstring, with 1 for each positive element and 0 otherwise.

    A string search is a single compiled call, whereas each equivalent array operation generates its own loop.
    """
    return f"array_join(transform({values}, x -> if(x > 0, '1', '0')), '')"


def count_set_bits(bitstring: str) -> str:
    """Count the set bits in a string produced by ``to_bitstring``."""
    return f"octet_length(replace({bitstring}, '0'))"


def last_set_bit_age(bitstring: str, limit: int) -> str:
    """Return the age in days of the last set bit (the final day has age 1), or ``limit`` if none is that recent."""
    return f"least(instr(concat(reverse({bitstring}), '1'), '1'), {limit})"


def first_set_bit_age(bitstring: str, length: int) -> str:
    """Return the age in days of the first set bit (the final day has age 1), or 0 if no bit is set."""
    return f"{length + 1} - instr(concat({bitstring}, '1'), '1')"


def find_date_gaps(dates: str) -> str:
    """Return the missing date ranges in a sorted date array, as structs of ``gap_start`` and ``gap_end``."""
    candidate_gaps = f"transform({dates}, (day, i) -> struct(day + 1 AS gap_start, get({dates}, i + 1) - 1 AS gap_end))"
    return f"filter({candidate_gaps}, gap -> gap.gap_start <= gap.gap_end)"


def to_dense_array(values_by_date: str, date_range: DayRange, fill_value: str) -> str:
    """Convert a date-to-value map to an array with one element per day of ``date_range``, imputing ``fill_value``.

    Zipping with a calendar map takes linear time, whereas a lookup per day would be quadratic, and it keeps the
    calendar's dates first. No element is null; ``array_compact`` marks the array as non-nullable, which lets Spark
    sort the values without boxing them.
    """
    dates = f"sequence(DATE '{date_range.first}', DATE '{date_range.last}')"
    calendar_map = (
        f"map_from_arrays({dates}, array_repeat({fill_value}, {len(date_range)}))"
    )
    filled_map = f"map_zip_with({calendar_map}, {values_by_date}, (day, zero, value) -> coalesce(value, zero))"
    return f"array_compact(slice(map_values({filled_map}), 1, {len(date_range)}))"
