"""Register warehouse tables in the Spark catalog for sessions that do not have this package."""

from __future__ import annotations

import re

from martwright.storage.files import Location
from martwright.storage.warehouse import Snapshot, Warehouse

_DATABASE_METADATA_KEY = "shared_as"


def register_tables(warehouse: Warehouse, database: str) -> None:
    """Register tables as ``database.<name>`` in the Spark catalog, now and after each later build.

    Sessions with the same metastore see the tables immediately. Other sessions can run the latest
    DDL script saved in ``<root>/_catalog``. Each table must be a single plain Parquet directory, so
    tables modified by incremental loads are fully rewritten first. Tables with hidden partitioning,
    which upserts and the demand stream maintain, are skipped.
    """
    if not re.fullmatch(r"\w+", database):
        raise ValueError(f"{database!r} is not a plain database name")
    with warehouse.change() as txn:
        fragmented_tables = {
            name: txn.read(name) for name in txn if not txn.location(name)
        }
        for name, df in fragmented_tables.items():
            if not txn.has_hidden_parts(name):
                txn.replace(name, df, txn.partition_column(name))
        current_names = [name for name in txn if txn.location(name)]
        tracked_names = sorted({*current_names, *txn.notes.get("shared_tables", [])})
        _check_no_managed_tables(warehouse, database, tracked_names)
        txn.notes.update(
            {_DATABASE_METADATA_KEY: database, "shared_tables": tracked_names}
        )

    # Give the database its own empty directory, because dropping it deletes that directory.
    database_location = _quote_location(warehouse.root / "_database")
    statements = [
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_location}"
    ]
    for name in tracked_names:
        statements.append(f"DROP TABLE IF EXISTS {database}.{name}")
        statements += (
            _build_table_ddl(warehouse, txn, database, name)
            if name in current_names
            else []
        )
    script = warehouse.root / "_catalog" / f"{warehouse.version():012d}.sql"
    script.write_text("".join(f"{statement};\n" for statement in statements))
    for statement in statements:
        warehouse.spark.sql(statement)


def refresh_registered_tables(warehouse: Warehouse) -> None:
    """Point catalog entries at the current table versions, if the warehouse has been registered."""
    if database := warehouse.snapshot().notes.get(_DATABASE_METADATA_KEY):
        register_tables(warehouse, database)


def _check_no_managed_tables(
    warehouse: Warehouse, database: str, table_names: list[str]
) -> None:
    """Raise if an existing table is not external, as dropping a managed table deletes its data."""
    catalog = warehouse.spark.catalog
    for table in (f"{database}.{name}" for name in table_names):
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} exists already and is not a shared warehouse table"
            )


def _build_table_ddl(
    warehouse: Warehouse, snapshot: Snapshot, database: str, name: str
) -> list[str]:
    table = f"{database}.{name}"
    partition_column = snapshot.partition_column(name)
    location = _quote_location(Location(warehouse.spark, snapshot.location(name)))
    create_sql = f"CREATE TABLE {table} ({snapshot[name].schema.toDDL()}) USING parquet LOCATION {location}"
    if partition_column is None:
        return [create_sql]
    return [
        f"{create_sql} PARTITIONED BY ({partition_column})",
        f"ALTER TABLE {table} RECOVER PARTITIONS",
    ]


def _quote_location(location: Location) -> str:
    return "'" + re.sub(r"(['\\])", r"\\\1", location.uri()) + "'"
