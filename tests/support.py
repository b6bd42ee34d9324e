"""Helpers for building test tables and comparing results with the SQL definitions run in DuckDB."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendscope.catalog import sql_definitions, with_shared_relations
from lendscope.sources.stored import StoredTable
from lendscope.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(rows, schema):
    """Build an Arrow table from rows and a table name or DDL schema string. Short rows are padded with nulls."""
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema="title_checkouts"):
    """Build a DataFrame from rows, using the checkouts schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def add_part_file(data_dir, table_name, rows):
    """Atomically add a part file to a table directory, so a running stream never reads a partial file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table_name), table_dir / ".draft")
    (table_dir / ".draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_tables(data_dir, **tables):
    """Write all input tables and return the data directory. Tables that are not provided are written empty."""
    for name in SCHEMAS:
        add_part_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def collect_tuples(df):
    """Collect the DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def sort_rows(rows):
    """Sort rows with a null-safe key, comparing floats last so rounding errors do not drive the order."""

    def sort_key(row):
        non_float_key = [
            (value is None, "" if isinstance(value, float) else repr(value))
            for value in row
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_rows(df, expected):
    """Assert that the DataFrame's rows match the expected rows, ignoring order."""
    _assert_close(collect_tuples(df), expected)


def assert_matches_definition(df, query_name, data_dir):
    """Assert that the DataFrame's columns, types and rows match the result of the query's SQL definition."""
    expected = run_duckdb_query(sql_definitions()[query_name], data_dir)
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    _assert_close(_arrow_rows(actual), _arrow_rows(expected))


def query_reference_rows(statement, data_dir):
    """Run a DuckDB statement and return its rows. It may use the relations shared by the SQL definitions."""
    return _arrow_rows(run_duckdb_query(with_shared_relations(statement), data_dir))


def run_duckdb_query(statement, data_dir):
    """Run a DuckDB statement against the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


@contextmanager
def stop_before(table_name):
    """Inject a failure between writing a stored table's files and committing them, and expect the block to raise."""
    original_save = StoredTable._save

    def save_or_fail(table, commit):
        if Path(table.path).name == table_name:
            raise InterruptedError("stopped for the test")
        original_save(table, commit)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(StoredTable, "_save", save_or_fail)
        yield


def _arrow_rows(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _assert_close(actual, expected):
    for got, wanted in zip(sort_rows(actual), sort_rows(expected)):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
