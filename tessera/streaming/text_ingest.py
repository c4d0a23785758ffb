"""Continuous parsing of tuple-text lines into typed entries with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.text import LOCATION, bad_lines, text_entries
from tessera.session import scratch_dir
from tessera.sources.text import parse_lines
from tessera.streaming.state import run_until_caught_up, stream_table


def stream_text_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Parse lines as new part files land; entries and malformed lines go to two file sinks.

    Each sink is a streaming Parquet sink with its own checkpoint, which
    records the files it has committed: after a stop, a restart neither
    loses nor repeats a line.  Returns the entries committed so far.
    """
    out_dir = out_dir or scratch_dir(spark, "stream-text")
    lines = parse_lines(stream_table(spark, root, "text_lines", max_files))
    run_until_caught_up(text_entries(lines).writeStream.format("parquet").option("path", f"{out_dir}/entries"),
                        f"{out_dir}/_checkpoints/entries")
    run_until_caught_up(bad_lines(lines).writeStream.format("parquet").option("path", f"{out_dir}/quarantine"),
                        f"{out_dir}/_checkpoints/quarantine")
    return spark.read.parquet(f"{out_dir}/entries").select(*LOCATION, "tag", "i", "j", "v").withColumn(
        "line_no", F.col("line_no").cast("long"))
