"""Register models in the Spark catalog so other sessions can query them by name."""

from liftworks.functions.expressions import text
from liftworks.operators.behavior.staging import build_staging_projections
from liftworks.plans.marts import MARTS, write_marts
from liftworks.sources.event_table import EventTable
from liftworks.sources.files import Location
from liftworks.sources.tables import VersionedTable


def publish_models(table: EventTable, output: str, database: str) -> None:
    """Rebuild the marts under ``output`` and register them and ``stg_events`` in ``database``.

    A mart's location is switched only after its new files are fully written. The view reflects
    appends immediately, but must be republished to pick up retention and compaction.
    """
    spark = table.spark
    quoted_db = _quote_identifier(database)

    def resolve_path(path: str) -> str:
        return Location(spark, path).absolute()

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted_db} LOCATION {text(resolve_path(output))}"
    )
    for mart, df in zip(MARTS, write_marts(table.read(), output)):
        (mart_dir,) = VersionedTable(spark, f"{output}/{mart}").folders()
        table_name = f"{quoted_db}.{mart}"
        location_clause = f"LOCATION {text(resolve_path(mart_dir))}"
        schema_ddl = df.schema.toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet {location_clause}"
        )
        spark.sql(f"ALTER TABLE {table_name} SET {location_clause}")

    # The view reads appended events through a glob, which must match at least one directory.
    if not table.has_changes():
        table.append(table.read().limit(0))
    columns = ", ".join(
        f"cast({name} AS {dtype}) AS {name}" for name, dtype in table.read().dtypes
    )
    view_sql = " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{_quote_identifier(resolve_path(path))} WHERE {condition}"
        for path, condition in table.sources_from_now()
    )
    for projection in build_staging_projections():
        view_sql = f"SELECT {', '.join(projection)} FROM ({view_sql})"
    spark.sql(f"CREATE OR REPLACE VIEW {quoted_db}.stg_events AS {view_sql}")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
