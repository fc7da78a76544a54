"""String normalization and surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5, trim, upper

from tillroll.functions.columns import ColumnOrName, as_column

# Null placeholder and separator used to build surrogate keys.
NULL_KEY_PART = "_null_"
KEY_SEPARATOR = "-"


def standard_code(text: ColumnOrName) -> Column:
    """Uppercase text and trim leading and trailing spaces. Tabs and inner spaces are preserved."""
    return upper(trim(text))


def key_text(*key_cols: ColumnOrName) -> Column:
    """Format a composite key as a readable, non-null string."""
    string_cols = (
        coalesce(as_column(column).cast("string"), lit(NULL_KEY_PART))
        for column in key_cols
    )
    return concat_ws(KEY_SEPARATOR, *string_cols)


def surrogate_key(*key_cols: ColumnOrName) -> Column:
    """Hash the natural key into a fixed-width surrogate key that is stable across runs."""
    return md5(key_text(*key_cols))
