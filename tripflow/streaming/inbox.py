"""Stream trip files from an inbox directory or from existing input datasets."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.sources import files, schemas
from tripflow.sources.inputs import input_path, read_input

# Takes the trip stream and the output directory.
StreamJob = Callable[[DataFrame, str], DataStreamWriter]

# Same signature as :func:`stream_inputs`. Blocks until the job has processed all input trips.
Feed = Callable[[SparkSession, StreamJob, str, Sequence[str], str], None]

BATCH_BYTES_SETTING = "spark.tripflow.batchBytes"
DEFAULT_BATCH_BYTES = 64 * 1024**3


def read_inbox(spark: SparkSession, inbox_dir: str, **options: object) -> DataFrame:
    """Recursively read the Parquet files arriving under ``inbox_dir`` as a stream of raw trips."""
    # Raise maxFileAge: by default, Spark skips files more than a week older than the newest one.
    reader = spark.readStream.schema(schemas.TRIPS_SCHEMA).options(
        recursiveFileLookup=True, maxFileAge="36500d", **options
    )
    return reader.parquet(str(inbox_dir))


def live_path(output_dir: str, name: str) -> str:
    return files.join(output_dir, "live", name)


def start(
    job: StreamJob, trips: DataFrame, output_dir: str, **trigger_options: object
) -> StreamingQuery:
    """Start or resume a streaming job, passing ``trigger_options`` to ``DataStreamWriter.trigger``.

    Offsets and state are checkpointed in a directory named after the job, alongside the output tables.
    """
    checkpoint_dir = files.join(live_path(output_dir, "_progress"), job.__name__)
    writer = job(trips, str(output_dir)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(**trigger_options) if trigger_options else writer).start()


def stream_inputs(
    spark: SparkSession,
    job: StreamJob,
    data_dir: str,
    names: Sequence[str],
    output_dir: str,
) -> None:
    """Run a streaming job over each named input in turn, reading the files in place.

    Each micro-batch is limited to ``spark.tripflow.batchBytes`` but includes at least one file.
    Files that were already processed are skipped, so reruns pick up only new files.
    """
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    for name in names:
        read_input(spark, data_dir, name)
        # The file stream source accepts a single file only if its path is a glob pattern.
        glob_pattern = re.sub(
            r"[\\*?\[\]{}]|.$",
            lambda match: "\\" + match[0],
            input_path(data_dir, name),
        )
        trips = read_inbox(spark, glob_pattern, maxBytesPerTrigger=max_batch_bytes)
        start(job, trips, output_dir, availableNow=True).awaitTermination()
