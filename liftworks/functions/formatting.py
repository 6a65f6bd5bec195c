"""Display formatting for numbers and messages. Decimal ties round away from zero."""

from string import Formatter

from liftworks.functions.expressions import text


def format_template(template: str, **fields: str) -> str:
    """Replace each ``{name}`` placeholder with the value of the matching SQL expression."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(text(literal))
        if name:
            parts.append(f"string({fields[name]})")
    return f"concat({', '.join(parts)})"


def format_fixed(value: str, decimals: int) -> str:
    """Format a number in fixed-point notation, e.g. ``0.0125``."""
    return f"format_string('%.{decimals}f', {value})"


def format_percent(ratio: str, decimals: int) -> str:
    """Format a ratio as a percentage, e.g. ``7.25%``.

    Rounds before scaling, since floating-point error from scaling could shift an exact tie.
    """
    return f"concat({format_fixed(f'round({ratio}, {decimals + 2}) * 100', decimals)}, '%')"


def _sign(value: str) -> str:
    return f"if({value} < 0, '-', '+')"


def format_signed_fixed(value: str, decimals: int) -> str:
    """Format a signed number, e.g. ``+0.0125``. Negatives that round to zero keep their sign."""
    return f"concat({_sign(value)}, {format_fixed(f'abs({value})', decimals)})"


def format_signed_percent(ratio: str, decimals: int) -> str:
    """Format a signed percentage, e.g. ``+12.5%``. Signs follow ``format_signed_fixed``."""
    return f"concat({_sign(ratio)}, {format_percent(f'abs({ratio})', decimals)})"


def format_trimmed_decimal(value: str) -> str:
    """Format a decimal without trailing zeros, e.g. ``0.05`` or ``95``."""
    return f"format_number({value}, '0.{'#' * 30}')"
