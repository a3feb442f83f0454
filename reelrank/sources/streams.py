"""Stream sources and sinks.

Any Structured Streaming source works (Kafka in production, files here);
format and options pass through.  A folder of Parquet tables can be read as a
stream of one table with a file-name filter, which is how the jobs are
replayed from stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_line_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                     schema: T.StructType | None = None, options: dict[str, str] | None = None,
                     file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a stream of records (for example log lines) from ``source``.

    For file formats ``source`` is a folder and ``file_glob`` picks the files
    of one table in it; for Kafka pass ``fmt="kafka"`` and the subscription in
    ``options`` and leave ``source`` empty.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source) if source else reader.load()


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay one stored Parquet table of a data folder as a stream, with its stored schema.

    The table may be one file or a folder of files: a path pattern, here one that fits the
    table's own name only, finds both.
    """
    schema = spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    return read_line_stream(spark, f"{data_dir}/{name}.parque[t]", "parquet", schema,
                            max_files_per_trigger=max_files_per_trigger)


def write_line_stream(stream: DataFrame, target: str, checkpoint: str, fmt: str = "parquet",
                      options: dict[str, str] | None = None, available_now: bool = False,
                      interval: str = "2 seconds", query_name: str | None = None) -> StreamingQuery:
    """Publish a stream to a sink with a checkpoint, so a restart neither loses nor repeats.

    The file sink commits each micro-batch atomically through its metadata
    log; for Kafka pass ``fmt="kafka"`` and the topic in ``options``.
    """
    writer = (stream.writeStream.format(fmt).options(**(options or {}))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if query_name:
        writer = writer.queryName(query_name)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=interval))
    return writer.start(target) if target and fmt != "kafka" else writer.start()
