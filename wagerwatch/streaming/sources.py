"""Streaming reads of the input tables (file sources with declared schemas)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagerwatch.sources import schemas, store


def table_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams table `name` from `source`.

    `source` is either the table's own folder of Parquet files (new files arrive as
    new micro-batches) or a folder holding ``<name>.parquet`` as a single file.
    """
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    table_dir = f"{source.rstrip('/')}/{name}.parquet"
    fs, path = store._fs(spark, table_dir)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(table_dir)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source)
