"""Text normalisation used to compare names and bank accounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Unicode white space (no-break and other wide spaces included), as names are typed.
WHITE_SPACE = r"(?U)\s"


def norm_name(x: Column) -> Column:
    """Trim, collapse inner white space to one space and lower-case."""
    return F.lower(F.trim(F.regexp_replace(x, WHITE_SPACE + "+", " ")))


def account_number_key(x: Column) -> Column:
    """Account number with every white-space character removed."""
    return F.regexp_replace(x, WHITE_SPACE, "")
