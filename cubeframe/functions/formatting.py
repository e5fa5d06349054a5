"""Number formats for publication tables and chart labels.

Tables use *significant* digits with one decimal count per column: each value
is written in scientific notation with ``digits`` significant figures,
trailing zeros of the mantissa dropped, and its decimals are
``max(0, mantissa decimals - exponent)``; a column uses the largest count.
Chart labels use a fixed decimal count.  Rounding is half away from zero on
the value's shortest decimal form, and integer digits are never rounded
away.  Marks default to the Danish style: ``.`` groups thousands and ``,``
marks decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EN_DASH = "–"  # U+2013, shown for zero cells
MISSING = ".."  # shown for missing cells

# Locales whose numbers print as 1.234,5; all others print 1,234.5.
COMMA_DECIMAL_LOCALES = ("da", "kl")


def significant_decimals(x: Column, digits: int = 3) -> Column:
    """Decimals a value needs to show ``digits`` significant figures (null for
    null, NaN or infinite values)."""
    sci = F.format_string(f"%.{max(digits, 1) - 1}e", x)
    mantissa = F.regexp_extract(sci, r"^-?([0-9]+(\.[0-9]*)?)e", 1)
    exponent = F.regexp_extract(sci, r"e([+-][0-9]+)$", 1)
    trimmed = F.regexp_replace(F.regexp_replace(mantissa, r"0+$", ""), r"\.$", "")
    trimmed = F.when(F.instr(mantissa, ".") > 0, trimmed).otherwise(mantissa)
    mdec = F.when(F.instr(trimmed, ".") > 0, F.length(trimmed) - F.instr(trimmed, ".")).otherwise(0)
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.when(finite, F.greatest(F.lit(0), mdec - exponent.cast("int")))


def format_fixed(x: Column, decimals: Column | int, big_mark: str = ".",
                 decimal_mark: str = ",") -> Column:
    """Print with a fixed number of decimals, grouped by three, with marks.

    ``decimals`` may be a literal or a column (one count per row).
    """
    d = F.lit(decimals) if isinstance(decimals, int) else decimals
    fmt = F.concat(F.lit("%,."), d.cast("string"), F.lit("f"))
    text = F.call_function("format_string", fmt, x.cast("double"))
    # Java prints 1,234.5; swap the marks through placeholders.
    marked = F.translate(text, ",.", "\u0001\u0002")
    swapped = F.replace(F.replace(marked, F.lit("\u0001"), F.lit(big_mark)),
                        F.lit("\u0002"), F.lit(decimal_mark))
    return F.when(x.isNotNull() & ~F.isnan(x.cast("double")), swapped)


def locale_marks(locale: str | None, big_mark: str | None = None,
                 decimal_mark: str | None = None) -> tuple[str, str]:
    """Marks for a locale; setting either mark explicitly disables the locale."""
    if big_mark is not None or decimal_mark is not None:
        return (big_mark if big_mark is not None else ","), (
            decimal_mark if decimal_mark is not None else ".")
    if locale in COMMA_DECIMAL_LOCALES:
        return ".", ","
    return ",", "."


def chart_label(x: Column, digits: int = 0, suffix: str = "", locale: str | None = "da",
                big_mark: str | None = None, decimal_mark: str | None = None) -> Column:
    """Data label: fixed decimals, local marks, then a suffix; null stays null."""
    big, dec = locale_marks(locale, big_mark, decimal_mark)
    return F.concat(format_fixed(x, digits, big, dec), F.lit(suffix))


def replace_zero(x: Column, text: Column, symbol: str = EN_DASH) -> Column:
    """The symbol where the numeric value is 0, else the formatted text."""
    return F.when(x == 0, F.lit(symbol)).otherwise(text)


def replace_missing(x: Column, text: Column, symbol: str = MISSING) -> Column:
    """The symbol where the value is null or NaN, else the formatted text."""
    return F.when(x.isNull() | F.isnan(x), F.lit(symbol)).otherwise(text)
