"""Reader for API pages saved as JSON files rather than in a response table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit, split

from tillwatch.functions.clock import to_utc_ntz
from tillwatch.operators.ranking import with_running_sums


def read_page_files(spark: SparkSession, pages_dir: str) -> DataFrame:
    """Read `<pages_dir>/<endpoint>/*.json` into the `api_responses` schema, with one request per file.

    IDs are assigned by modification time using only file metadata, which avoids sorting the response bodies.
    """
    files = spark.read.load(
        str(pages_dir),
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.json",
    )
    file_metadata = files.select(
        "path", to_utc_ntz(col("modificationTime")).alias("fetched_at")
    )
    metadata_with_ids = with_running_sums(
        file_metadata, [col("fetched_at"), col("path")], response_id=lit(1)
    )
    return files.join(metadata_with_ids, "path").select(
        "response_id",
        col("response_id").alias("request_id"),
        element_at(split("path", "/"), -2).alias("endpoint"),
        "fetched_at",
        lit(200).alias("http_status"),
        col("content").cast("string").alias("body"),
    )
