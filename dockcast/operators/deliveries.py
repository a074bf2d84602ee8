"""File-level reporting on forecast exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_if,
    datediff,
    nullif,
    struct,
    xxhash64,
)

from dockcast.operators.joins import lookup_join
from dockcast.session import materialize
from dockcast.sources.lines import parse_forecast_lines
from dockcast.sources.schemas import STATUS_OK


def build_delivery_report(forecast_feed: DataFrame) -> DataFrame:
    """Return one row per file with its delivery count, delay, bad line count and the file it duplicates, if any.

    Files are compared by a fingerprint, the XOR of the hashes of their numbered lines, so no file has to be
    collected into one task. Each file is matched only to the earliest file with the same content.
    """
    lines = parse_forecast_lines(
        forecast_feed.groupBy(*forecast_feed.columns)
        .agg(count("*").alias("copies"))
        .withColumn("digest", xxhash64("line_no", "line_text"))
    )
    files = materialize(
        lines.groupBy("file_name").agg(
            F.min("received_at").alias("received_at"),
            F.max("copies").alias("deliveries"),
            count("*").alias("line_count"),
            count_if(~col("status").isin(STATUS_OK, "header", "blank")).alias(
                "bad_lines"
            ),
            datediff(F.min("received_at").cast("date"), F.max("forecast_date")).alias(
                "days_late"
            ),
            bit_xor("digest").alias("fingerprint"),
        )
    )
    content_key = ["fingerprint", "line_count"]
    originals = files.groupBy(*content_key).agg(
        F.min(struct("received_at", "file_name"))["file_name"].alias("original")
    )
    matched = lookup_join(files, originals, content_key, spread_by=["file_name"])
    return matched.select(
        *files.drop("fingerprint").columns,
        nullif("original", "file_name").alias("reissue_of")
    )
