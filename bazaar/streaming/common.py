"""Sources, sinks and run helpers shared by the stream jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bazaar.session import use_utc
from bazaar.sources.tables import schema_of


def watch_path(path: str) -> str:
    """The file source watches folders; a single Parquet file is watched
    through a pattern that matches only that file."""
    local = path.replace("file:", "", 1)
    if os.path.isfile(local) and path.endswith(".parquet"):
        return path[:-1] + "[t]"
    return path


def read_feed(spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    use_utc(spark)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(path))


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with the availableNow trigger."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_file_sink(df: DataFrame, out: str, checkpoint: str, *, mode: str = "append",
                    available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).format("parquet").option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(out)
