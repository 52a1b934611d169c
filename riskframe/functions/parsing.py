"""Column parsers for the text-coded loan fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python worker. Each parser exists as SQL text
(``*_sql``, taking the SQL of its input) and as a Column function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.sqltext import E, slit

# Three-letter English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def percent_text_sql(x: str) -> str:
    """'13.56%', ' 7.90%' or '13.56 %' as the text '13.56' (no cast yet)."""
    return f"trim(replace(CAST({x} AS STRING), '%', ''))"


def try_percent_sql(x: str) -> str:
    return f"try_cast({percent_text_sql(x)} AS DOUBLE)"


def percent_sql(x: str, name: str = "int_rate") -> str:
    """Percent text as a double; text that does not parse fails the job."""
    parsed = try_percent_sql(x)
    msg = f"concat({slit(name + ': not a percentage: ')}, CAST({x} AS STRING))"
    return (f"CAST(CASE WHEN {x} IS NOT NULL AND {parsed} IS NULL THEN raise_error({msg}) "
            f"ELSE {parsed} END AS DOUBLE)")


def term_sql(x: str) -> str:
    """First run of digits as a double (' 36 months' -> 36.0); null when none."""
    return f"try_cast(regexp_extract(CAST({x} AS STRING), '(\\\\d+)', 1) AS DOUBLE)"


def emp_length_sql(x: str) -> str:
    """Employment length in whole years.

    After trimming: null, '< 1 ...' or '<1 ...' give 0, text starting with '10'
    gives 10, otherwise the first run of digits, or 0 when there is none.
    The value is not clamped.
    """
    t = f"trim(CAST({x} AS STRING))"
    return (f"CAST(CASE WHEN {t} IS NULL THEN 0 "
            f"WHEN startswith({t}, '< 1') OR startswith({t}, '<1') THEN 0 "
            f"WHEN startswith({t}, '10') THEN 10 "
            f"ELSE coalesce(try_cast(regexp_extract({t}, '(\\\\d+)', 1) AS INT), 0) END AS INT)")


def issue_month_sql(x: str) -> str:
    """Issue date as 'YYYY-MM'.

    Reads 'Mon-YYYY' with an English month abbreviation in any case, or an
    ISO date 'YYYY-MM-DD'; anything else gives null.
    """
    t = f"CAST({x} AS STRING)"
    pat = "'^([A-Za-z]{3})-(\\\\d{4})$'"
    months = ", ".join(slit(m) for m in MONTHS)
    mon_no = f"array_position(array({months}), lower(regexp_extract({t}, {pat}, 1)))"
    from_name = (f"CASE WHEN {mon_no} > 0 THEN concat(regexp_extract({t}, {pat}, 2), '-', "
                 f"lpad(CAST({mon_no} AS STRING), 2, '0')) END")
    iso = (f"CASE WHEN {t} RLIKE '^\\\\d{{4}}-\\\\d{{2}}-\\\\d{{2}}$' "
           f"THEN date_format(try_to_date({t}, 'yyyy-MM-dd'), 'yyyy-MM') END")
    return f"coalesce({from_name}, {iso})"


def _name(c: Column | str) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")


def try_parse_percent(c: Column | str) -> Column:
    """Percent text as a double; null when null or not a number."""
    return E(try_percent_sql(_name(c)))


def parse_percent(c: Column | str, name: str = "int_rate") -> Column:
    return E(percent_sql(_name(c), name))


def parse_term(c: Column | str) -> Column:
    return E(term_sql(_name(c)))


def parse_emp_length(c: Column | str) -> Column:
    return E(emp_length_sql(_name(c)))


def issue_month(c: Column | str) -> Column:
    return E(issue_month_sql(_name(c)))
