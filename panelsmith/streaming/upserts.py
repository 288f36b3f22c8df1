"""Helpers for upserting a stream into a persistent table."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from panelsmith.sources.upserts import UpsertTable


def collect_run_dates(batch_df: DataFrame) -> list[date]:
    """Return the distinct run dates in a micro-batch."""
    return [
        run_date for (run_date,) in batch_df.select("run_date").distinct().collect()
    ]


def process_available_batches(
    stream_df: DataFrame,
    out_dir: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Process all micro-batches available since the checkpoint in ``out_dir``, then stop."""
    writer = stream_df.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def upsert_stream(
    table: UpsertTable,
    stream_df: DataFrame,
    out_dir: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Upsert each available micro-batch and return the updated table."""
    process_available_batches(
        stream_df, out_dir, lambda batch_df, _: table.upsert(prepare(batch_df), out_dir)
    )
    return table.read(stream_df.sparkSession, out_dir)
