"""Structured Streaming file source configuration."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# The file source skips files more than maxFileAge older than the newest one seen. Late files must still be read.
_NO_AGE_LIMIT = "36500d"


def create_file_stream_reader(
    spark: SparkSession, schema: StructType, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that processes each new file once. Without a limit, all pending files form one micro-batch."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _NO_AGE_LIMIT)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )
