"""Streaming ingestion of any catalog table into a bronze table, with schema evolution for new columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewlake.sources.tables import TableSpec


def ingest_table(
    spark: SparkSession, source: str, target: str, checkpoint: str
) -> DataFrame:
    """Append the rows of `source` not yet processed under `checkpoint` to `target`, and return the target table.

    New source columns are added to the target and are null in its existing rows.
    """
    spark.catalog.refreshTable(source)
    stream = spark.readStream.table(source)
    schema = stream.schema.toNullable()
    sql_args = {"target": target}
    metadata = TableSpec(
        target, f"Every row of {source}, unchanged.", "bronze"
    ).metadata_sql()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:target) ({schema.toDDL()}) USING parquet {metadata}",
        sql_args,
    )

    existing_columns = {name.lower() for name in spark.table(target).columns}
    if new_fields := [
        field for field in schema if field.name.lower() not in existing_columns
    ]:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:target) ADD COLUMNS ({StructType(new_fields).toDDL()})",
            sql_args,
        )

    writer = stream.writeStream.trigger(availableNow=True)
    writer.toTable(target, "parquet", checkpointLocation=checkpoint).awaitTermination()
    spark.catalog.refreshTable(target)
    return spark.table(target)
