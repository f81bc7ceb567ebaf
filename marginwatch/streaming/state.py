"""Sources and runs of the Structured Streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginwatch.sources.raw import DECLARED_SCHEMAS
from marginwatch.sources.store import _Fs


def stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path a file stream watches for table ``name``: its folder, or a one-file
    glob when the table is a single Parquet file."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    p, filesystem = _Fs(spark)._path(path)
    if filesystem.exists(p) and filesystem.getFileStatus(p).isDirectory():
        return path
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def raw_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of a raw extract's rows as files arrive, with its declared schema."""
    reader = spark.readStream.schema(DECLARED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(query_writer, checkpoint: str):
    """Start a stream that processes everything available, then stops.

    Progress lives in ``checkpoint``: running again later resumes after the
    last committed micro-batch, neither repeating nor skipping input.
    """
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
