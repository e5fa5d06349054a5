"""Column expressions over member codes: period codes, wildcard patterns and
language letters.  All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period codes: annual 2019, quarterly 2019Q3, monthly 2019M07.
ANNUAL = r"^[0-9]{4}\z"
QUARTER = r"^[0-9]{4}Q[1-4]\z"
MONTH = r"^[0-9]{4}M(0[1-9]|1[0-2])\z"
PERIOD = r"^[0-9]{4}(Q[1-4]|M(0[1-9]|1[0-2]))?\z"


def is_period(code: Column) -> Column:
    """True when the code is an annual, quarterly or monthly period code."""
    return F.coalesce(code.rlike(PERIOD), F.lit(False))


def period_end(code: Column) -> Column:
    """Exclusive end of a period as a UTC timestamp, null for other codes.

    A year ends on 1 January of the next year, quarter n on the first day of
    month 3n+1 and a month on the first day of the next month.
    """
    year = F.substring(code, 1, 4).cast("int")
    quarter = F.substring(code, 6, 1).cast("int")
    month = F.substring(code, 6, 2).cast("int")
    start_month = (
        F.when(code.rlike(ANNUAL), F.lit(1))
        .when(code.rlike(QUARTER), (quarter - 1) * 3 + 1)
        .when(code.rlike(MONTH), month)
    )
    months = F.when(code.rlike(ANNUAL), F.lit(12)).when(code.rlike(QUARTER), F.lit(3)).when(
        code.rlike(MONTH), F.lit(1))
    start = F.make_date(year, start_month, F.lit(1))
    end = F.add_months(start, months)
    return F.when(
        is_period(code),
        F.make_timestamp(F.year(end), F.month(end), F.lit(1), F.lit(0), F.lit(0), F.lit(0),
                         F.lit("UTC")),
    )


def glob_to_like(pattern: str) -> str:
    """Translate a wildcard pattern (* any run, ? one character) to LIKE syntax.

    Every other character is literal, including % and _, which are escaped
    with a backslash.
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def glob_to_regex(pattern: str) -> str:
    """Translate a wildcard pattern to an anchored Java regular expression."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch.isalnum():
            out.append(ch)
        else:
            out.append("\\" + ch if ch not in "\n\r" else ch)
    return "^" + "".join(out) + "$"


def glob_regex_column(pattern: Column) -> Column:
    """Anchored regex for a wildcard pattern held in a column (per-row patterns)."""
    # Quote the whole pattern, then reopen the quote around each wildcard.
    quoted = F.concat(F.lit("\\Q"), F.replace(pattern, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    star = F.replace(quoted, F.lit("*"), F.lit("\\E.*\\Q"))
    one = F.replace(star, F.lit("?"), F.lit("\\E.\\Q"))
    return F.concat(F.lit("^"), one, F.lit("$"))


def has_wildcard(value: Column) -> Column:
    return F.instr(value, "*") + F.instr(value, "?") > 0


def language_of_letter(letter: Column) -> Column:
    """Language of a table ID's third letter: N kl, D da, E en, any case."""
    up = F.upper(letter)
    return F.when(up == "N", "kl").when(up == "D", "da").when(up == "E", "en")


def language_of_table(table_id: Column) -> Column:
    return language_of_letter(F.substring(table_id, 3, 1))
