"""Numeric parsing and binning."""

from gaugehouse.functions.literals import text_literal

# A plain cast would also accept `1f`, `0x1p3`, `NaN` and `Infinity`.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite(number: str) -> str:
    """Check that a number is neither NaN nor infinite. Null input returns null.

    One comparison covers both cases because Spark orders NaN above infinity.
    """
    return f"(abs({number}) < double('inf'))"


def to_number(text: str) -> str:
    """Parse a decimal string as a finite double, or return null if invalid.

    The sign, decimal point, exponent and surrounding spaces are optional.
    """
    number = f"try_cast({text} AS DOUBLE)"
    in_range = f"{number} > double('-inf') AND {number} < double('inf')"
    return f"IF({in_range} AND {text} RLIKE {text_literal(_DECIMAL_PATTERN)}, {number}, NULL)"


def floor_to_multiple(number: str, width: float) -> str:
    """Round down to a multiple of `width`. Unlike `floor`, this is exact for any double."""
    remainder = f"({number} % {width})"
    return f"({number} - {remainder} - IF({remainder} < 0, {width}, 0))"
