"""Backfill a streaming job from a stored table."""

from __future__ import annotations

from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, coalesce, col, lit, percentile_approx

from tillwatch.errors import HistoryChanged
from tillwatch.operators.totals import content_digest
from tillwatch.session import with_shuffle_partitions
from tillwatch.settings import BackfillConfig
from tillwatch.sources.folders import Folder, materialize
from tillwatch.streaming.job import StreamJob


def replay(
    job: StreamJob, df: DataFrame, config: BackfillConfig = BackfillConfig()
) -> DataFrame:
    """Write a table to the job's landing directory in arrival-ordered chunks, process each, and return the result.

    Rerunning on the same folder, after an interruption or because the table has grown, writes only the rows that
    have not landed yet. Raises HistoryChanged if a previously landed row was modified or deleted in the source.
    """
    spark = df.sparkSession
    session = (
        with_shuffle_partitions(spark, config.state_partitions)
        if config.state_partitions
        else spark
    )
    landing_dir = Folder(session, job.folder.path) / "_landing"
    if num_landed_chunks := len(landing_dir.names()):
        job.drain(landing_dir)
        landed = spark.read.schema(df.schema).parquet(
            landing_dir.path, recursiveFileLookup=True
        )
        df = _get_pending_rows(df, landed, job.arrival_column)
    chunks = (
        []
        if num_landed_chunks and df.isEmpty()
        else _parts(df, job.arrival_column, config.batches)
    )
    for chunk_id, chunk in enumerate(chunks, start=num_landed_chunks):
        # Stage each chunk and then move it into place, so that the stream never reads a partial write.
        staging_dir = job.folder / "_outbox" / uuid4().hex
        chunk.write.parquet(staging_dir.path)
        staging_dir.move_to(landing_dir / f"{chunk_id:06d}")
        job.drain(landing_dir)
    job.flush()
    return job.result()


def _get_pending_rows(
    df: DataFrame, landed: DataFrame, arrival_column: str
) -> DataFrame:
    """Return the source rows that have not landed yet.

    Filters on the high-water mark if a digest confirms that earlier rows are unchanged; otherwise compares all rows.
    """
    is_new = coalesce(
        col(arrival_column) > landed.agg(F.max(arrival_column)).scalar(), lit(True)
    )
    if content_digest(df.filter(~is_new)) == content_digest(landed):
        return df.filter(is_new)
    if changed := landed.exceptAll(df).count():
        raise HistoryChanged(
            f"{changed} rows changed or vanished after they were streamed; use a new folder",
            changed,
        )
    return materialize(df.exceptAll(landed))


def _parts(df: DataFrame, arrival_column: str, count: int) -> list[DataFrame]:
    """Split `df` into at most `count` chunks of roughly equal size, in arrival order."""
    probs = [i / count for i in range(count)]
    quantiles = array_distinct(
        F.slice(
            percentile_approx(arrival_column, probs, accuracy=100 * count), 2, count
        )
    )
    (bounds,) = df.agg(quantiles.cast("array<string>")).first()
    data_type = df.schema[arrival_column].dataType
    above_bounds = [
        col(arrival_column) > lit(bound).cast(data_type) for bound in bounds or ()
    ]
    return [
        df.filter(gt_low & ~gt_high)
        for gt_low, gt_high in pairwise([lit(True), *above_bounds, lit(False)])
    ]
