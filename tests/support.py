"""Test helpers for comparing results with expected rows or reference SQL, inspecting plans and injecting failures."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.types import StructType

from tests.samples import make_arrow_table
from tillroll import plain_sql
from tillroll.storage import files


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, key, *columns):
    """Collect rows as ``{key: value}`` for one column or ``{key: tuple}`` for several. Keys must be unique."""
    rows = collect_records(df)
    result = {
        row[key]: (
            row[columns[0]] if len(columns) == 1 else tuple(row[c] for c in columns)
        )
        for row in rows
    }
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def values(df, *columns):
    """Collect sorted values for one column or sorted tuples for several, with nulls last."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def make_dataframe(spark, schema, rows):
    """Build a DataFrame from a DDL schema and tuples. Dates, timestamps and decimals may be strings."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(struct_type, records), struct_type)


def run_sql(sql, input_dir):
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def _sort_key(row):
    non_float_key = [
        (name, value is None, str(value))
        for name, value in sorted(row.items())
        if not isinstance(value, float)
    ]
    return non_float_key, [
        round(value, 6) for _, value in sorted(row.items()) if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert that rows are equal, ignoring order. Floats use a small tolerance; other values must match exactly."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"


def assert_matches_sql(df, query_name, input_dir):
    assert_same_rows(
        collect_records(df), run_sql(plain_sql.load_query(query_name), input_dir)
    )


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Make small inputs use the same plans as large ones: shuffle joins, and sorted data split across many partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopped_before_publishing(folder, after=0):
    """Allow ``after`` publishes to ``folder``, inject a failure before the next, and assert that the block raises."""
    original_move, published_paths = files.move, []

    def move_or_fail(spark, source, target):
        if target.endswith(folder) or f"{folder}/_versions/" in target:
            if len(published_paths) == after:
                raise RuntimeError("stopped for the test")
            published_paths.append(target)
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "move", move_or_fail)
        yield
