"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from rowgate.schemas import SALE_COLUMNS, TABLE_SCHEMAS
from rowgate.sources.lake import Draft
from tests.odd_tables import generate_edge_case_tables

HEADER = ",".join(SALE_COLUMNS)

SCHEMAS = {name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()} | {
    "orders": pa.schema(
        {"o_orderkey": pa.int64(), "o_custkey": pa.int64(), "o_totalprice": "f8"}
    ),
    "lineitem": pa.schema({"l_orderkey": pa.int64(), "l_linenumber": pa.int32()}),
    "customer": pa.schema({"c_custkey": pa.int64()}),
    "events": pa.schema(
        {
            "event_id": pa.int64(),
            "ts": pa.timestamp("us"),
            "user_id": pa.int64(),
            "event_type": pa.string(),
            "value": pa.float64(),
            "props": pa.string(),
        }
    ),
}


def sale(sale_id, customer_id=1, total="10.00", **changes):
    return {
        "sale_id": sale_id,
        "customer_id": customer_id,
        "product": "Oak Tray",
        "category": "kitchen",
        "quantity": 1,
        "unit_price": Decimal("10.00"),
        "total_amount": None if total is None else Decimal(total),
        "payment_method": "card",
        "status": "approved",
        "sale_date": date(2025, 3, 1),
        "source_file": "raw/sales/north/a.csv",
        "arrived_at": datetime(2025, 3, 2),
    } | changes


def version(customer_id, updated_at=date(2025, 1, 1), **changes):
    # The customer details are synthetic test data.
    return {
        "customer_id": customer_id,
        "name": f"Person {customer_id}",
        "email": f"person{customer_id}@shop.example",
        "city": "Norvale",
        "state": "NV",
        "updated_at": updated_at,
        "arrived_at": datetime(2025, 1, 2),
    } | changes


def make_correction(
    correction_id, sale_id, corrected_at=datetime(2025, 4, 1), **changes
):
    return sale(sale_id, **changes) | {
        "correction_id": correction_id,
        "corrected_at": corrected_at,
    }


def make_table_df(spark, table_name, rows):
    """Return rows as a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]), TABLE_SCHEMAS[table_name]
    )


def sale_line(sale_id, customer_id=1, total="10.00", status="approved"):
    return f"{sale_id},{customer_id},Oak Tray,kitchen,1,10.00,{total},card,{status},2025-03-01"


def make_customer_csv_line(customer_id, day=1):
    return f"{customer_id},Person,v{day}@shop.example,Norvale,NV,2025-01-{day:02d}"


def write_csv(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def make_notes_df(spark, *values):
    return spark.createDataFrame(values, "id long, note string, month string").coalesce(
        1
    )


def publish(lake, df, partition_by=None, replace=False):
    draft = lake.draft()
    if replace:
        draft.clear("t")
    draft.append({"t": df}, partition_by)
    draft.commit({})


def get_data_files(df):
    """Return the paths of the data files containing the DataFrame's rows."""
    return {Path(urlparse(url).path) for (url,) in tuples(df, "_metadata.file_path")}


def corrupt_parquet_data(path):
    """Corrupt a Parquet file's data pages while leaving its footer intact."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(b"PAR1".ljust(footer_offset, b"\xff") + content[footer_offset:])
    path.with_name(f".{path.name}.crc").write_bytes(b"")


def write_table(data_dir, table_name, rows):
    """Append rows to a table in the data directory as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), table_dir / "_next")
    (table_dir / "_next").rename(part_path)


def write_edge_case_tables(data_dir, seed=0):
    """Write tables with nulls, ties, duplicates and extreme values, three files per table."""
    for table_name, rows in generate_edge_case_tables(seed).items():
        for part in range(3):
            write_table(data_dir, table_name, rows[part::3])
    return str(data_dir)


def write_empty_tables(data_dir):
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def is_valid(row):
    return row["customer_id"] is not None and (row["total_amount"] or 0) >= 0


def tuples(result, *columns):
    """Return the rows of a DataFrame or Arrow table as a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_row_sort_key)


def _row_sort_key(row):
    non_float_key = [
        (v is not None, v) if not isinstance(v, float) else (True, 0) for v in row
    ]
    return non_float_key, [f"{v:.6f}" for v in row if isinstance(v, float)]


def assert_same_rows(actual, expected):
    """Assert that two results are equal as multisets, with a tolerance for floats only."""
    if isinstance(expected, pa.Table):
        actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
        assert actual.column_names == expected.column_names
        assert actual.schema.types == expected.schema.types
    actual = tuples(actual)
    expected = tuples(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_at_commit(published=False):
    """Inject a failure just before the first commit, or just after it if `published` is true."""
    original_commit = Draft.commit

    def failing_commit(*args, **kwargs):
        if published:
            original_commit(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    with patch.object(Draft, "commit", failing_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
