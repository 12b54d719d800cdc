"""Register stored tables in the Spark catalog so that they can be queried with SQL.

The data directories are partitions of an external table, exposed through a view. Updating the
view is a single catalog operation, so queries never see a partial write. The view's last column
is ``day``; filtering on it enables partition pruning.
"""

import hashlib
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hourlake.sources import files
from hourlake.sources.layouts import UNDATED, strip_bucket_suffix

# View properties that record the underlying stored table and its registered version.
# The keys omit the package name because Spark redacts any property containing "url".
_OWNER = "stored.table"
_SHOWN = "stored.publication"


class IncompatibleTargetError(ValueError):
    """A catalog name refers to an incompatible write target. Nothing has been written."""


def identifier(name: str) -> str:
    """Quote each part of a dotted name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, parent_dir: str) -> None:
    """Create a namespace under ``parent_dir`` if it does not already exist."""
    location = _sql_string_literal(f"{parent_dir}/{namespace}.db")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(namespace)} LOCATION {location}"
    )


def is_table(spark: SparkSession, name: str) -> bool:
    """Return whether ``name`` exists and is a table rather than a view."""
    quoted = identifier(name)
    exists = spark.catalog.tableExists(quoted)
    return exists and spark.catalog.getTable(quoted).tableType not in (
        "VIEW",
        "TEMPORARY",
    )


def get_registered_version(spark: SparkSession, name: str, location: str) -> int | None:
    """Return the table version registered under ``name``, or None if the name does not exist.

    Raise ``IncompatibleTargetError`` if ``name`` does not refer to the table at ``location``.
    """
    if not spark.catalog.tableExists(identifier(name)):
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {identifier(name)}").collect())
    if properties.get(_OWNER) != _digest(location):
        raise IncompatibleTargetError(
            f"{name} exists and is not the name of the table at {location}"
        )
    return int(properties[_SHOWN])


def sync_catalog_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    version: int,
    data_dirs: Collection[str],
    registered_dirs: Collection[str] | None,
) -> None:
    """Point the view ``name`` at ``data_dirs``, applying only the changes from ``registered_dirs``.

    If ``registered_dirs`` is None, e.g. after an interruption, list partitions from the catalog.
    """
    view = identifier(name)
    schema_ddl = schema.toDDL()
    is_new = not spark.catalog.tableExists(view)
    if is_new and "." in name:
        ensure_namespace(spark, name.rpartition(".")[0], location.rpartition("/")[0])

    def ensure_external_table(path: str, partitioning: str = "") -> str:
        table = identifier(f"{name}_files_{_digest(schema_ddl + path)}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet {partitioning} "
            f"LOCATION {_sql_string_literal(path)}"
        )
        return table

    files.make_dirs(spark, f"{location}/data")
    base_table = ensure_external_table(
        f"{location}/data", "PARTITIONED BY (day STRING, part STRING)"
    )
    target_parts = _parts(data_dirs)
    existing_parts = _parts(registered_dirs or [])
    if registered_dirs is None and not is_new:
        partition_rows = spark.sql(f"SHOW PARTITIONS {base_table}").collect()
        existing_parts = {
            partition.rpartition("=")[2]: None for (partition,) in partition_rows
        }
    to_add = target_parts.keys() - existing_parts.keys()
    to_drop = existing_parts.keys() - target_parts.keys()
    if to_add:
        clauses = (
            f"{_partition_spec(p)} LOCATION {_sql_string_literal(f'{location}/{target_parts[p]}')}"
            for p in to_add
        )
        spark.sql(f"ALTER TABLE {base_table} ADD IF NOT EXISTS {' '.join(clauses)}")

    # Part names start with their version number, so new parts stay hidden until the view is updated.
    excluded_parts = ", ".join(map(_sql_string_literal, ["", *to_drop]))
    columns = ", ".join(map(identifier, schema.names))
    version_filter = f"part < '{version + 1:010d}' AND part NOT IN ({excluded_parts})"
    query = f"SELECT {columns}, day FROM {base_table} WHERE {version_filter}"
    for path in (
        data_dir for data_dir in data_dirs if not data_dir.startswith("data/")
    ):
        query += f" UNION ALL SELECT {columns}, '{UNDATED}' FROM {ensure_external_table(path)}"
    properties = (
        f"TBLPROPERTIES ('{_OWNER}' = '{_digest(location)}', '{_SHOWN}' = '{version}')"
    )
    statement = f"CREATE VIEW {view} {properties}" if is_new else f"ALTER VIEW {view}"
    spark.sql(f"{statement} AS {query}")
    if to_drop:
        spark.sql(
            f"ALTER TABLE {base_table} DROP IF EXISTS {', '.join(map(_partition_spec, to_drop))}"
        )
    if not is_new:
        spark.sql(f"ALTER VIEW {view} SET {properties}")


def _parts(data_dirs: Collection[str]) -> dict[str, str]:
    """Map part names (``<write>.<day>``) to internal directories (``data/<write>/day=<day>``)."""
    internal_dirs = (path for path in data_dirs if path.startswith("data/"))
    return {
        path.removeprefix("data/").replace("/day=", "."): path for path in internal_dirs
    }


def _partition_spec(part: str) -> str:
    return f"PARTITION (day = '{strip_bucket_suffix(part.partition('.')[2])}', part = '{part}')"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
