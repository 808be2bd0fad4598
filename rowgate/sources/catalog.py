"""Register published lake tables in the SQL catalog without copying data."""

import uuid
from collections.abc import Collection, Iterable, Mapping
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, posexplode
from pyspark.sql.types import StructType

from rowgate.functions.text import sql_string
from rowgate.sources import files
from rowgate.sources.layout import Table, partition_of, write_of

WRITE_ID = "write_id"

_RUN, _SHAPE = "rowgate.run_no", "rowgate.shape"


def serve(
    spark: SparkSession, database: str, name: str, table: Table, run_no: int
) -> None:
    """Create or update an external table to point at the folders published by a run.

    The catalog supports one location per partition, so ``write_id`` is added as a partition column
    whenever a partition, or an unpartitioned table, spans multiple folders.

    The table is altered in place, even when columns are added, to preserve its grants and comments.
    Any other schema change builds a staging table and swaps it in.
    """
    ensure_not_managed(spark, database, name)
    keys = {table.partition_by: partition_of} if table.partition_by else {}
    columns = table.schema
    if len(set(map(partition_of, table.folders))) < len(table.folders):
        keys[WRITE_ID], columns = write_of, f"{columns}, {WRITE_ID} STRING"
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, keys))})" if keys else ""
    )
    ddl = f"({columns}) USING parquet {partition_clause}"
    location = sql_string(_get_table_location(spark, table))

    qualified_name = target = _quote_identifier(database, name)
    ddl_hash = sha256(ddl.encode()).hexdigest()
    schema_matches = (
        _get_table_properties(spark, qualified_name).get(_SHAPE) == ddl_hash
    )
    if schema_matches or _try_evolve_schema(spark, qualified_name, columns, keys):
        spark.sql(f"ALTER TABLE {target} SET LOCATION {location}")
    else:
        if spark.catalog.tableExists(qualified_name):
            target = _quote_identifier(database, f"{name}_{uuid.uuid4().hex}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
        spark.sql(f"CREATE TABLE {target} {ddl} LOCATION {location}")
    if keys:
        specs = (
            _partition_spec((key, get_value(folder)) for key, get_value in keys.items())
            for folder in table.folders
        )
        _set_partitions(
            spark, target, dict(zip(specs, table.paths)), WRITE_ID not in keys
        )
    properties = f"'{_RUN}' = '{run_no}', '{_SHAPE}' = '{ddl_hash}'"
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ({properties})")
    if target != qualified_name:
        spark.sql(f"DROP TABLE {qualified_name}")
        spark.sql(f"ALTER TABLE {target} RENAME TO {qualified_name}")
    spark.catalog.refreshTable(qualified_name)


def served_run(spark: SparkSession, database: str, name: str) -> int | None:
    """Return the run number that a catalog table points to, or None if there is none."""
    run_no = _get_table_properties(spark, _quote_identifier(database, name)).get(_RUN)
    return run_no and int(run_no)


def ensure_not_managed(spark: SparkSession, database: str, name: str) -> None:
    """Raise if the table exists and is not external, since replacing it would delete its files."""
    qualified_name = _quote_identifier(database, name)
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{qualified_name} exists and is not an external table.")


def describe_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """List a catalog table's columns with their types and non-null counts."""
    qualified_name = _quote_identifier(database, table)
    columns = spark.table(qualified_name).dtypes
    counts = ", ".join(f"count({_quote_identifier(column)})" for column, _ in columns)
    names, types = (lit(list(values)) for values in zip(*columns))
    return (
        spark.sql(
            f"SELECT count(*) AS table_rows, array({counts}) AS filled FROM {qualified_name}"
        )
        .select("table_rows", posexplode("filled"))
        .select(
            lit(table).alias("table_name"),
            (col("pos") + 1).alias("column_no"),
            get(names, "pos").alias("column_name"),
            get(types, "pos").alias("data_type"),
            "table_rows",
            col("col").alias("filled_rows"),
        )
    )


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    exists = spark.catalog.tableExists(name)
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()) if exists else {}


def _try_evolve_schema(
    spark: SparkSession, name: str, columns: str, keys: Collection[str]
) -> bool:
    """Try to match the target schema by only appending columns, and return True on success."""
    if _SHAPE not in _get_table_properties(spark, name):
        return False
    existing_keys = [
        column.name for column in spark.catalog.listColumns(name) if column.isPartition
    ]
    target_schema = StructType.fromDDL(columns)
    existing, target = (
        [(field.name, field.dataType) for field in schema]
        for schema in (spark.table(name).schema, target_schema)
    )
    # Partition columns come last in both schemas.
    start = len(existing) - len(keys)
    end = len(target) - len(keys)
    if (
        existing_keys != list(keys)
        or start > end
        or target[:start] + target[end:] != existing
    ):
        return False
    if start < end:
        spark.sql(
            f"ALTER TABLE {name} ADD COLUMNS ({target_schema[start:end].toDDL()})"
        )
    return True


def _get_table_location(spark: SparkSession, table: Table) -> str:
    """Return the folder containing exactly the table's data, or an empty placeholder path."""
    write_ids = set(map(write_of, table.folders))
    if len(write_ids) == 1:
        path = f"{table.location}/{write_ids.pop()}"
        if len(files.names_matching(spark, f"{path}/*=*")) <= len(table.folders):
            return path
    return f"{table.location}/empty"


def _partition_spec(values: Iterable[tuple[str, str]]) -> str:
    return f"PARTITION ({', '.join(f'{_quote_identifier(key)} = {sql_string(value)}' for key, value in values)})"


def _set_partitions(
    spark: SparkSession, name: str, paths: Mapping[str, str], move: bool
) -> None:
    """Add and drop partitions to match ``paths``. With ``move``, also update existing locations."""
    existing_specs = {
        _partition_spec(map(unquote, part.split("=")) for part in partition.split("/"))
        for (partition,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    for spec in sorted(existing_specs & paths.keys()) if move else ():
        spark.sql(f"ALTER TABLE {name} {spec} SET LOCATION {sql_string(paths[spec])}")
    if add_clauses := [
        f"{spec} LOCATION {sql_string(paths[spec])}"
        for spec in paths.keys() - existing_specs
    ]:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
    if stale_specs := existing_specs - paths.keys():
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(stale_specs)}")
