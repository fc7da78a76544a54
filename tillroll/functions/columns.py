"""General helpers for column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnull, struct, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def first_match(
    cases: Iterable[tuple[str, Column]], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, treating null conditions as false."""
    (label, condition), *rest = cases
    result = when(condition, label)
    for label, condition in rest:
        result = result.when(condition, label)
    return result.otherwise(otherwise)


def all_matches(cases: Iterable[tuple[str, Column]]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    return concat_ws(",", *(when(condition, label) for label, condition in cases))


def first_by(value: ColumnOrName, *order_by: ColumnOrName) -> Column:
    """Aggregate to the ``value`` of the first row sorted by ``order_by``, ascending with nulls last.

    Ties are broken by the lowest value. Unlike a ranking window, this allows partial aggregation before the shuffle.
    """
    fields = []
    for position, column in enumerate([*order_by, value]):
        fields += [
            isnull(column).alias(f"missing_{position}"),
            as_column(column).alias(f"field_{position}"),
        ]
    return F.min(struct(*fields))[f"field_{len(order_by)}"]
