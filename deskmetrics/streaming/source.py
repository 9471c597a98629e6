"""Raw tickets as a stream of Parquet files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.sources.schema import RAW_SCHEMA, check_raw


# Spark skips files that are older than this in relation to the newest one it has seen.
MAX_FILE_AGE = "36500d"


def ticket_stream(spark: SparkSession, landing_path: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw tickets read as a stream with the declared ten-column schema.

    Files are taken in landing order; ``max_files_per_trigger`` bounds how many
    files one micro-batch reads. The declared schema means the stream never
    infers types from whatever file lands first. Files count as new however old
    their modification times are: copies often keep them, and uploads come late.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return check_raw(reader.parquet(landing_path))
