"""Typing of loan text fields and normalisation of free text."""

from __future__ import annotations

import re

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space including Unicode spaces such as the no-break space.
_SPACE_CLASS = r"[\s\p{Z}\x{FEFF}]"


def trim_text(c: Column) -> Column:
    """Trim leading and trailing white space (Unicode spaces too); empty becomes null."""
    t = F.regexp_replace(c, rf"^{_SPACE_CLASS}+|{_SPACE_CLASS}+$", "")
    return F.when(t != "", t)


def parse_percent(c: Column) -> Column:
    """'38.64%' -> 38.64; a number with an optional trailing '%', else null."""
    t = trim_text(c)
    num = F.regexp_extract(t, r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*%?$", 1)
    return F.when(num != "", num.try_cast("double"))


def term_months(c: Column) -> Column:
    """'36 months' (leading space allowed) -> 36; else null."""
    num = F.regexp_extract(F.trim(c), r"^(\d+)(\s+months?)?$", 1)
    return F.when(num != "", num.try_cast("int"))


def emp_years(c: Column) -> Column:
    """'< 1 year' -> 0, 'N year(s)' -> N, '10+ years' -> 10; anything else null."""
    t = trim_text(c)
    num = F.regexp_extract(t, r"^(\d+(?=\s)|10(?=\+))\+?\s+years?$", 1)
    return (
        F.when(t == "< 1 year", F.lit(0))
        .when(num != "", num.try_cast("int"))
        .otherwise(F.lit(None).cast("int"))
    )


def month_year_date(c: Column, fmt: str = "MMM-yyyy") -> Column:
    """First day of the month of 'Mon-yyyy' text; null when absent or unparsable."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[A-Za-z]{3}-\d{4}$"), F.try_to_date(t, fmt))


def zip3(c: Column) -> Column:
    """The first three characters of the ZIP text (null stays null)."""
    return F.substring(c, 1, 3)


@F.pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (Spark has no built-in for it); Arrow-batched."""
    return s.str.normalize("NFKC")


def normalize_title(c: Column) -> Column:
    """Unicode NFKC, lower case, runs of white space to one space, trimmed; empty -> null."""
    t = F.lower(nfkc(c))
    t = F.regexp_replace(t, rf"{_SPACE_CLASS}+", " ")
    t = F.trim(t)
    return F.when(t != "", t)


def snake_case(name: str) -> str:
    """Lower case; each run of non-alphanumerics becomes one underscore; trimmed of underscores."""
    return re.sub(r"[^0-9a-z]+", "_", name.lower()).strip("_")
