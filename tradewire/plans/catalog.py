"""Catalog operations: schemas, external tables over stored files, previews and listings.

Statements are idempotent (IF NOT EXISTS), so running setup twice changes nothing.
"""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewire import storage
from tradewire.schemas import INGEST_DAY, RECORD_FIELDS

SOURCE_PROPERTY = "tradewire.source_folder"
CLOSED_PROPERTY = "tradewire.closed_rows"
SINCE_PROPERTY = "tradewire.live_since"
ARCHIVED_PROPERTY = "tradewire.last_archived"
TRADE_TABLE_DDL = ", ".join(f"`{c}` STRING" for c in RECORD_FIELDS)


def quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    loc = f" LOCATION {quoted(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`{loc}")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The location a catalog table reads, or None when there is no such table."""
    if not spark.catalog.tableExists(name.replace("`", "")):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name.replace("`", "")):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def source_folder(spark: SparkSession, name: str) -> str | None:
    """The folder a table or view was registered from, or None."""
    return _properties(spark, name).get(SOURCE_PROPERTY)


@dataclass(frozen=True)
class DailyTable:
    """What the view of a trade table stored by ingestion day reads: the rows of the writer's
    `folder` ingested since the day `since`, and those of `closed`, a query over files that
    maintenance wrote in place of earlier days. `last_archived` is the folder of the rows that
    the latest run of the archive took out."""

    folder: str
    closed: str | None = None
    since: datetime.date = datetime.date(1970, 1, 1)
    last_archived: str | None = None

    def query(self) -> str:
        live = f"{select_trades(self.folder)} WHERE {INGEST_DAY} >= DATE'{self.since.isoformat()}'"
        return f"{self.closed} UNION ALL {live}" if self.closed else select_trades(self.folder)


def select_trades(folder: str) -> str:
    return f"SELECT {', '.join(f'`{c}`' for c in RECORD_FIELDS)} FROM parquet.{backquote(folder)}"


def read_daily_table(spark: SparkSession, name: str, location: str) -> DailyTable:
    """The view `name` as last published for the table in `location`, or a plain view of it."""
    known, folder = _properties(spark, name), storage.qualified(spark, location)
    if known.get(SOURCE_PROPERTY) != folder or CLOSED_PROPERTY not in known:
        return DailyTable(folder)
    since = datetime.date.fromisoformat(known[SINCE_PROPERTY])
    return DailyTable(folder, known[CLOSED_PROPERTY], since, known.get(ARCHIVED_PROPERTY))


def publish_daily_table(spark: SparkSession, name: str, table: DailyTable) -> None:
    """Create the view of a daily table, or replace it in one statement."""
    known = {SOURCE_PROPERTY: table.folder}
    if table.closed:
        known |= {CLOSED_PROPERTY: table.closed, SINCE_PROPERTY: table.since.isoformat()}
    if table.last_archived:
        known[ARCHIVED_PROPERTY] = table.last_archived
    listed = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in known.items())
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({listed}) AS {table.query()}")


def is_stored_by_day(spark: SparkSession, location: str) -> bool:
    return any(n.startswith(f"{INGEST_DAY}=") for n in storage.list_names(spark, location))


def register_daily_table(spark: SparkSession, name: str, location: str) -> None:
    """Register a trade table that is stored by ingestion day, as a view of its five columns.
    A view registered from this folder stays as it is, also after a compaction replaced it."""
    folder = storage.qualified(spark, location)
    if source_folder(spark, name) != folder:
        publish_daily_table(spark, name, DailyTable(folder))


def backquote(path: str) -> str:
    return "`" + path.replace("`", "``") + "`"


def register_trade_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> None:
    """Register stored files as the five-column trade table, read in the writer's format.

    The table remembers the folder it was registered from. Registering that folder again
    changes nothing, also after maintenance has moved the table to rewritten files; another
    folder becomes the table's location in a single statement.
    """
    source = storage.qualified(spark, location)
    remember = f"ALTER TABLE {name} SET TBLPROPERTIES ('{SOURCE_PROPERTY}' = {quoted(source)})"
    current = table_location(spark, name)
    if current is None:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TRADE_TABLE_DDL}) USING {fmt} LOCATION {quoted(location)}")
        spark.sql(remember)
        return
    if source != (source_folder(spark, name) or storage.qualified(spark, current)):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(location)}")
        spark.sql(remember)
        spark.catalog.refreshTable(name)


def preview(spark: SparkSession, name: str, n: int = 10) -> DataFrame:
    """Any n rows of the table, unordered; the limit is pushed into the scan."""
    return spark.table(name).limit(n)


def list_tables(spark: SparkSession, schema: str) -> DataFrame:
    """Tables of a schema; temporary views are left out."""
    return (
        spark.sql(f"SHOW TABLES IN `{schema}`")
        .where(~F.col("isTemporary"))
        .select(F.col("namespace").alias("schema_name"), F.col("tableName").alias("table_name"))
    )


def list_schemas(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW SCHEMAS").select(F.col("namespace").alias("schema_name"))


def list_catalog(spark: SparkSession, schema: str) -> DataFrame:
    """One row per schema (table_name NULL) plus one row per table of `schema`."""
    schemas = list_schemas(spark).select("schema_name", F.lit(None).cast("string").alias("table_name"))
    return schemas.unionByName(list_tables(spark, schema))


def refreshed_scan(spark: SparkSession, name: str) -> DataFrame:
    """Scan the table after refreshing its cached file listing, so appended files show."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def setup_trade_table(
    spark: SparkSession,
    schema: str,
    schema_location: str,
    table: str,
    table_location: str,
    fmt: str = "parquet",
    preview_rows: int = 10,
) -> DataFrame:
    """Create the schema and the table if absent, confirm the schema lists the table, and
    return the preview."""
    create_schema(spark, schema, schema_location)
    name = f"`{schema}`.`{table}`"
    if is_stored_by_day(spark, table_location):
        register_daily_table(spark, name, table_location)
    else:
        register_trade_table(spark, name, table_location, fmt)
    listed = {r.table_name.lower() for r in list_tables(spark, schema).collect()}
    if table.lower() not in listed:
        raise RuntimeError(f"table {name} is not listed in schema {schema}")
    return preview(spark, name, preview_rows)
