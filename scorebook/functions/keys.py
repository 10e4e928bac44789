"""Expressions over composite keys."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def key_text(key_columns: Sequence[str]) -> Column:
    """Format a composite key as a readable string, such as ``3000017/9/null``."""
    return F.concat_ws(
        "/",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("null"))
            for name in key_columns
        ),
    )
