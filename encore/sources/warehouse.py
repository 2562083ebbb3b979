"""Warehouse tables: a catalog database of Parquet tables for staging and the star.

Tables are created from fixed DDL, appended to by position after selecting the
table's columns by name, and dropped or reset as a whole, which is all the load
needs. Each append is one write job: if any task fails, the job commits nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.schemas import ALL_TABLES, ddl
from encore.session import scratch_path

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class Warehouse:
    """The seven tables of one warehouse, kept in database ``database`` at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not _NAME.match(database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.database = database
        self.location = location
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the shared checkpoint folder."""
        path = scratch_path(spark, label)
        name = re.sub(r"[^A-Za-z0-9_]", "_", path.rsplit("/", 1)[-1])
        return cls(spark, name, path)

    def name(self, table: str) -> str:
        if table not in ALL_TABLES and not _NAME.match(table):
            raise ValueError(f"bad table name {table!r}")
        return f"`{self.database}`.`{table}`"

    def create_tables(self, tables: list[str] | None = None) -> None:
        for t in tables or list(ALL_TABLES):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(t)} ({ddl(ALL_TABLES[t])}) USING parquet")

    def drop_tables(self, tables: list[str] | None = None) -> None:
        for t in tables or list(ALL_TABLES):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(t)}")

    def reset(self) -> None:
        """Drop, then recreate, all seven tables."""
        self.drop_tables()
        self.create_tables()

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def folder(self, table: str) -> str:
        """Where the table's files are."""
        described = self.spark.sql(f"DESCRIBE FORMATTED {self.name(table)}").where("col_name = 'Location'")
        return described.first()["data_type"]

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows; columns are selected by the table's names, then bound by position."""
        cols = [f.name for f in ALL_TABLES[table].fields] if table in ALL_TABLES else self.table(table).columns
        df.select(*[F.col(f"`{c}`") for c in cols]).write.insertInto(self.name(table))
        self.refresh(table)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Give one of the seven tables new content, which may be read from the table itself.

        The rows are written to a copy, which then takes the table's place, so a stop leaves either the
        old or the new table whole; ``finish_replacing`` ends a swap that stopped half-way.
        """
        kept = self.name(f"{table}_kept")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {kept} ({ddl(ALL_TABLES[table])}) USING parquet")
        rows.select(*ALL_TABLES[table].names).write.insertInto(kept, overwrite=True)
        self._swap(table)

    def finish_replacing(self, tables: list[str]) -> None:
        for table in tables:
            if self.exists(f"{table}_old"):
                self._swap(table)

    def _swap(self, table: str) -> None:
        kept, old = f"{table}_kept", f"{table}_old"
        if self.exists(table) and not self.exists(old):
            self.spark.sql(f"ALTER TABLE {self.name(table)} RENAME TO {self.name(old)}")
        if not self.exists(table):
            self.spark.sql(f"ALTER TABLE {self.name(kept)} RENAME TO {self.name(table)}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(old)}")

    def refresh(self, table: str) -> None:
        """Drop cached file listings of a table written through another session.

        Micro-batch writes run in the stream's own session, so the warehouse session
        must re-list the table's files before reading it again.
        """
        self.spark.catalog.refreshTable(self.name(table))

    def count(self, table: str) -> int:
        return self.table(table).count()

    def counts(self, tables: list[str] | None = None) -> DataFrame:
        """(table_name, row_count) for the given tables, as one DataFrame."""
        parts = [
            self.table(t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
            for t in (tables or list(ALL_TABLES))
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def save_extra(self, df: DataFrame, table: str, mode: str = "append") -> None:
        """Write a table that is not part of the star (quarantine, history, aggregates)."""
        df.write.mode(mode).format("parquet").saveAsTable(self.name(table))
        self.refresh(table)
