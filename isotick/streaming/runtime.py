"""Utilities for starting, awaiting and backfilling streaming jobs.

A streaming job watches an inbox directory and stores its tables and checkpoints under one output
directory so that they stay in sync. No job uses a watermark, so Spark never drops late data.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from isotick.sources import schemas, storage
from isotick.sources.deliveries import build_delivery_filters
from isotick.sources.formats import empty_table
from isotick.sources.workspace import scratch_path

POLL_SECONDS = 5
INTERVAL_SECONDS = 10

# Soft limit on input bytes per micro-batch; remaining files are processed in later batches.
BATCH_BYTES_CONFIG_KEY = "spark.isotick.batchBytes"
DEFAULT_BATCH_BYTES = 256 * 2**30


def bounded_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader that splits a backlog into bounded batches, so a failure replays only one.

    A delivery may be split at any point, so use this only for jobs that do not depend on row order.
    """
    max_bytes = spark.conf.get(BATCH_BYTES_CONFIG_KEY, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


@dataclass(frozen=True)
class StreamJob:
    """Named streaming queries that write to ``output`` and resume from their checkpoints.

    ``result`` reads the output written so far. ``on_progress`` is called for each non-empty batch.
    """

    spark: SparkSession
    output: str
    writers: dict[str, DataStreamWriter]
    result: Callable[[], DataFrame]
    on_progress: Callable[[StreamingQueryProgress], None] = lambda progress: None

    def run(
        self, *, drain: bool = False, interval_seconds: int = INTERVAL_SECONDS
    ) -> None:
        """Run until stopped or, with ``drain``, until all files present at start are processed."""
        last_reported: dict[str, int] = {}
        with self.started(
            drain=drain, interval_seconds=interval_seconds
        ) as active_queries:
            while active_queries:
                query = active_queries.pop(0)
                if not query.awaitTermination(POLL_SECONDS):
                    active_queries.append(query)
                for progress in query.recentProgress:
                    if progress.numInputRows and progress.batchId > last_reported.get(
                        query.id, -1
                    ):
                        last_reported[query.id] = progress.batchId
                        self.on_progress(progress)

    @contextmanager
    def started(
        self, *, drain: bool = False, interval_seconds: int = INTERVAL_SECONDS
    ) -> Iterator[list[StreamingQuery]]:
        """Start the queries, yield them while they run concurrently, and stop them all on exit."""
        interval = f"{interval_seconds} seconds"
        trigger = {"availableNow": True} if drain else {"processingTime": interval}
        with ExitStack() as cleanup:
            queries = []
            for name, writer in self.writers.items():
                checkpoint = f"{self.output}/checkpoints/{name}"
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
                cleanup.callback(queries[-1].stop)
            yield queries


def backfill(
    job_factory: Callable[..., StreamJob],
    feeds: list[DataFrame],
    *static_paths: str,
    as_text: bool = False,
) -> DataFrame:
    """Replay archived feeds through a streaming job and return its final result.

    Deliveries are written to the inboxes in arrival order. The job drains each one, stops, and
    resumes from its checkpoint for the next. ``static_paths`` locate its non-streaming inputs.
    """
    spark = feeds[0].sparkSession
    inboxes = [scratch_path(spark, "inbox") for _ in feeds]
    job = None
    for delivery_filter in build_delivery_filters(*feeds):
        for feed, inbox in zip(feeds, inboxes):
            if as_text:
                feed.filter(delivery_filter).select("line").write.mode("append").text(
                    inbox
                )
            else:
                feed.filter(delivery_filter).write.mode("append").parquet(inbox)
        job = job or job_factory(
            spark, *inboxes, *static_paths, scratch_path(spark, "stream")
        )
        job.run(drain=True)
    return job.result()


def write_batch(df: DataFrame, batch_id: int, base_dir: str) -> None:
    """Write a batch to its own directory, overwriting it on replay."""
    df.write.mode("overwrite").parquet(f"{base_dir}/batch={batch_id}")


def read_batches(spark: SparkSession, base_dir: str, schema: str) -> DataFrame:
    """Read all batches written so far."""
    if not storage.exists(spark, base_dir):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema).parquet(base_dir).select(schemas.column_names(schema))
    )
