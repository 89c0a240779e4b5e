"""Null-check predicates."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, supports predicate pushdown."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))
