"""Sort orders expressed as lists of ascending fields, usable for both sorting and comparison."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields are compared lexicographically, each ascending with nulls first.
SortOrder = Sequence[Column | str]


def sort_key(sort_order: SortOrder) -> Column:
    """Pack the sort fields into a single comparable struct with the same ordering."""
    return F.named_struct(
        *(
            arg
            for index, field in enumerate(sort_order)
            for arg in (F.lit(f"field_{index}"), field)
        )
    )


def numeric_sort_fields(
    column: str, descending: bool = False, nulls_first: bool = False
) -> list[Column]:
    """Return sort fields for a numeric column: a double for fast sorting, then the exact value as a tiebreaker."""
    value = -F.col(column) if descending else F.col(column)
    return [
        F.coalesce(value.cast("double"), F.lit(-inf if nulls_first else inf)),
        value,
    ]
