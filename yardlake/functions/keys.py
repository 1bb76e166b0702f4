"""Natural and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiter between the components of a composite key.
KEY_SEPARATOR = "||"


def all_not_null(*col_names: str) -> Column:
    """Check that no given column is null. Unlike ``dropna``, this is pushed down to the scan."""
    return F.expr(" AND ".join(f"`{col_name}` IS NOT NULL" for col_name in col_names))


def natural_key(*col_names: str) -> Column:
    """Concatenate the key columns into one string; null if any of them is null."""
    return F.when(all_not_null(*col_names), F.concat_ws(KEY_SEPARATOR, *col_names))


def surrogate_key(*col_names: str) -> Column:
    """Return the hex MD5 of the natural key, so facts can be keyed without a dimension lookup."""
    return F.md5(natural_key(*col_names))


def key_hash_bucket(*col_names: str) -> Column:
    """Return a deterministic hash bucket from 0 to 15: the surrogate key's first hex digit."""
    return F.conv(F.substring(surrogate_key(*col_names), 1, 1), 16, 10).cast("int")
