"""Temperature units: reading their labels, and conversion between °F, °C and K."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALES = ("F", "C", "K")


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def unit_code(label: Column | str) -> Column:
    """'F', 'C' or 'K' for a units label, ignoring case, blanks and one leading '°'/'º'."""
    name = F.trim(F.regexp_replace(F.trim(F.lower(_col(label))), r"^[°º]", ""))
    return (
        F.when(name.isin("f", "fahrenheit"), "F").when(name.isin("c", "celsius"), "C").when(name.isin("k", "kelvin"), "K")
    )


def convert(value: Column | str, code: Column | str, target: str) -> Column:
    """Convert temperatures from the scale named by ``code`` to ``target``; unknown codes give null."""
    value, code = _col(value), _col(code)
    celsius = F.when(code == "C", value).when(code == "F", (value - 32) / 1.8).when(code == "K", value - 273.15)
    converted = {"C": celsius, "F": celsius * 1.8 + 32, "K": celsius + 273.15}[target]
    # A value on its own scale already stays exactly as it is.
    return F.when(code == target, value).otherwise(converted)
