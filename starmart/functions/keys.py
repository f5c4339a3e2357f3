"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that replaces a null input before hashing, so that a null and an
# empty string give different keys.  It is the token of the widely used
# warehouse surrogate-key macro, kept so keys match warehouses built with it.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: str | Column, null_token: str = NULL_TOKEN) -> Column:
    """Lower-case hex MD5 of the inputs as text, joined by ``-``.

    Integers hash as their decimal text, so ``surrogate_key("c_custkey")`` for
    customer 1 is ``md5("1")``.  Only hash integers and strings: doubles print
    differently across engines.
    """
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    parts = [F.coalesce(_as_column(c).cast("string"), F.lit(null_token)) for c in cols]
    if len(parts) == 1:
        return F.md5(parts[0])
    return F.md5(F.concat_ws("-", *parts))
