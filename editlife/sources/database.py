"""Output databases for publishing results: any JDBC database, or a folder of Parquet tables."""

import os
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editlife.reporting import log
from editlife.sources.commits import VersionedTable
from editlife.sources.folders import (
    materialize_with_aggregates,
    release,
    scratch_folder,
)

DATABASE_SETTING = "spark.editlife.database"
JDBC_CLASS_SETTING = "spark.editlife.jdbcClass"
CONNECTIONS_SETTING = "spark.editlife.connections"
USER_ENV_VAR = "EDITLIFE_DB_USER"
PASSWORD_ENV_VAR = "EDITLIFE_DB_PASSWORD"

DEFAULT_CONNECTIONS = 8

_MAX_WRITE_ATTEMPTS = 3
_DERBY_URL_PREFIX = "jdbc:derby:"


class Database(Protocol):
    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        """Read the whole table. ``split_on`` names an integer column used to partition the read across tasks."""

    def count(self, table: str) -> int:
        """Return the row count without fetching the rows."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database accessed through at most ``connections`` concurrent connections."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = DEFAULT_CONNECTIONS

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Write to a staging table and then swap it in, so readers never see a partial write."""
        # A task that commits and then loses its executor is retried and inserts duplicates. The row count detects this.
        staged_df, (expected_count,) = materialize_with_aggregates(df, F.count("*"))
        writer = staged_df.write.options(
            batchsize=10_000, numPartitions=self.connections
        )
        staging_table = f"{table}_{uuid4().hex[:8]}"
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer.jdbc(self.url, staging_table, "overwrite", dict(self.properties))
            actual_count = self.count(staging_table)
            if actual_count == expected_count:
                release(staged_df)
                return self._swap(staging_table, table)
            log.warning(
                "%s holds %d rows where %d were written; writing it again",
                staging_table,
                actual_count,
                expected_count,
            )
        raise RuntimeError(
            f"could not write exactly {expected_count} rows to {staging_table}; {table} is unchanged"
        )

    def _swap(self, staging_table: str, table: str) -> None:
        """Drop and rename in one transaction. This is atomic in databases such as PostgreSQL and Derby."""
        jvm = self.spark._jvm
        unqualified_name = table.rpartition(".")[2]
        scala_properties = jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = (
            jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcOptionsInWrite(
                self.url, table, scala_properties
            )
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith(_DERBY_URL_PREFIX)
            else "ALTER TABLE {} RENAME TO {}"
        )
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            table_exists = jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils.tableExists(
                connection, options
            )
            connection.setAutoCommit(False)
            try:
                if table_exists:
                    connection.createStatement().execute(f"DROP TABLE {table}")
                connection.createStatement().execute(
                    rename_sql.format(staging_table, unqualified_name)
                )
                connection.commit()
            finally:
                connection.rollback()

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        predicates = None
        if split_on:
            # Modulo partitioning spreads heavy-tailed columns evenly, whereas equal-width ranges would be skewed.
            partition_expr = f'ABS(MOD(COALESCE("{split_on}", 0), {self.connections}))'
            predicates = [
                f"{partition_expr} = {partition_id}"
                for partition_id in range(self.connections)
            ]
        properties = {"fetchsize": "10000", **self.properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def count(self, table: str) -> int:
        count_query = f"(SELECT COUNT(*) AS n FROM {table}) counted"
        return int(
            self.spark.read.jdbc(
                self.url, count_query, properties=dict(self.properties)
            ).first()[0]
        )


@dataclass(frozen=True)
class FolderDatabase:
    """One versioned Parquet table per name under ``root``, for results too large for a database server."""

    spark: SparkSession
    root: str

    def overwrite(self, table: str, df: DataFrame) -> None:
        self._versions(table).add(df.write.parquet)

    def read(self, table: str, split_on: str | None = None) -> DataFrame:
        folder = self._versions(table).current()
        if folder is None:
            raise FileNotFoundError(f"{self.root} has no table {table}")
        return self.spark.read.parquet(folder)

    def count(self, table: str) -> int:
        return self.read(table).count()

    def _versions(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{table}")


def open_database(
    spark: SparkSession,
    location: str,
    driver_class: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> Database:
    """Open the database at a ``jdbc:`` URL or folder path. JDBC credentials come from environment variables.

    ``driver_class`` is required for JDBC drivers that do not register themselves.
    """
    if not location.startswith("jdbc:"):
        return FolderDatabase(spark, location)
    env_vars = {"user": USER_ENV_VAR, "password": PASSWORD_ENV_VAR}
    properties = {
        name: os.environ[env_var]
        for name, env_var in env_vars.items()
        if env_var in os.environ
    }
    if driver_class:
        properties["driver"] = driver_class
    if location.startswith(_DERBY_URL_PREFIX):
        # Strings are stored as CLOBs in Derby, which cannot compare them.
        properties["pushDownPredicate"] = "false"
    return JdbcDatabase(spark, location, properties, connections)


def output_database(spark: SparkSession) -> Database:
    """Open the session's configured database, defaulting to Parquet tables that last as long as the application."""
    location = spark.conf.get(DATABASE_SETTING, None) or scratch_folder(
        spark, "database"
    )
    connections = int(spark.conf.get(CONNECTIONS_SETTING, str(DEFAULT_CONNECTIONS)))
    return open_database(
        spark, location, spark.conf.get(JDBC_CLASS_SETTING, None), connections
    )
