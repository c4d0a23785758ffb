"""Tuple-text directories stored as lines: parsing, quarantine and directory reports.

``text_lines`` holds one row per line of a part file: its directory
``path``, ``file`` name, 1-based ``line_no`` and raw ``line``.  Every query
parses lines with the same column expression (``parse_tuple_line``), inside
the JVM, one pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.multiply import matmul_outer
from tessera.session import scratch_dir
from tessera.sources.tables import read_table
from tessera.sources.text import parse_lines, write_matrix

LOCATION = ["path", "file", "line_no"]


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every stored line with ``valid``, ``tag``, ``i``, ``j``, ``v`` parsed from it."""
    return parse_lines(read_table(spark, root, "text_lines"))


def text_entries(lines: DataFrame) -> DataFrame:
    """Valid lines as typed entries with their origin; tags are kept as written."""
    return lines.where(F.col("valid")).select(*LOCATION, "tag", "i", "j", "v")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with their location and text exactly as stored."""
    return lines.where(~F.col("valid")).select(*LOCATION, "line")


def ingest_text_matrices(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse all lines into typed entries and quarantine the malformed ones.

    Entries go to ``<out_dir>/entries`` partitioned by directory, malformed
    lines to ``<out_dir>/quarantine``; both are Parquet.  The lines are parsed
    once into a Parquet staging table that both outputs read.  Returns the
    entries as read back.
    """
    out_dir = out_dir or scratch_dir(spark, "ingested-text")
    staged = f"{out_dir}/_parsed"
    parsed_lines(spark, root).write.parquet(staged)
    lines = spark.read.parquet(staged)
    text_entries(lines).write.partitionBy("path").parquet(f"{out_dir}/entries")
    bad_lines(lines).write.parquet(f"{out_dir}/quarantine")
    # Directory names stay strings, whatever they look like, and no entries at all are an empty table.
    schema = text_entries(lines).schema
    entries = spark.read.schema(schema).parquet(f"{out_dir}/entries")
    return entries.fillna("", ["path"]).select(*LOCATION, "tag", "i", "j", "v")


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed line with its location and original text."""
    return bad_lines(parsed_lines(spark, root))


def text_dir_report(spark: SparkSession, root: str) -> DataFrame:
    """Per directory: lines, tagged, plain and malformed lines, and number of files."""
    lines = parsed_lines(spark, root)
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid") & F.col("tag").isNotNull(), 1)).alias("tagged"),
        F.count(F.when(F.col("valid") & F.col("tag").isNull(), 1)).alias("plain"),
        F.count(F.when(~F.col("valid"), 1)).alias("malformed"),
        F.countDistinct("file").alias("files"),
    )


def tag_mismatch_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid tagged lines in ``…/left`` or ``…/right`` whose tag is not exactly ``L`` or ``R``."""
    lines = parsed_lines(spark, root).where(F.col("valid") & F.col("tag").isNotNull())
    expected = F.when(F.col("path").endswith("/left"), F.lit("L")).when(F.col("path").endswith("/right"), F.lit("R"))
    return lines.where(expected.isNotNull() & (F.col("tag") != expected)).select(*LOCATION, "tag")


def text_matrices(spark: SparkSession, root: str) -> DataFrame:
    """Every directory read as a matrix, keeping tags and dropping malformed lines."""
    return parsed_lines(spark, root).where(F.col("valid")).select("path", "tag", "i", "j", "v")


def run_operands(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines of ``R/left`` and ``R/right`` as operands A and B keyed by ``run = R``.

    A run exists only when both directories have lines; the directory decides
    the operand and tags are ignored.
    """
    side = F.when(F.col("path").endswith("/left"), F.lit("left")).when(F.col("path").endswith("/right"), F.lit("right"))
    run = F.regexp_extract(F.col("path"), r"^(.*)/(left|right)$", 1)
    tagged = lines.withColumn("_side", side).where(F.col("_side").isNotNull()).withColumn("run", run)
    both = tagged.groupBy("run").agg(F.countDistinct("_side").alias("_sides")).where(F.col("_sides") == 2).select("run")
    valid = tagged.where(F.col("valid")).join(both, "run", "left_semi")
    a = valid.where(F.col("_side") == "left").select("run", "i", "j", "v")
    b = valid.where(F.col("_side") == "right").select("run", "i", "j", "v")
    return a, b


# What the writer calls the partition folder of an empty value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _folder_value(name: Column) -> Column:
    """The value that a partition folder's name stands for: escaped once by the writer, once in the file's address."""
    unescaped = name
    for _ in range(2):
        unescaped = F.url_decode(F.replace(unescaped, F.lit("+"), F.lit("%2B")))
    return F.when(unescaped == NO_VALUE, "").otherwise(unescaped)


def multiply_text_runs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Multiply every run's ``left`` by its ``right`` directory and write each product as text.

    Malformed lines are written to ``<out_dir>/quarantine`` with their
    location; products go to ``<out_dir>/products/run=<run>/`` as plain
    ``(i,j,v)`` lines, and the write fails if that folder already exists.
    Returns the products read back from the written text.
    """
    out_dir = out_dir or scratch_dir(spark, "text-products")
    staged = f"{out_dir}/_parsed"
    parsed_lines(spark, root).write.parquet(staged)
    lines = spark.read.parquet(staged)
    bad_lines(lines).write.parquet(f"{out_dir}/quarantine")
    a, b = run_operands(lines)
    write_matrix(matmul_outer(a, b, ["run"]), f"{out_dir}/products", mode="error", partition_by=["run"])
    # One string column is read, so the run is taken from the folder's name as it was written.
    run = F.regexp_extract(F.col("_metadata.file_path"), r"/run=([^/]*)/[^/]*$", 1)
    back = spark.read.option("recursiveFileLookup", "true").schema("value string").text(f"{out_dir}/products")
    parsed = parse_lines(back.select(F.col("value").alias("line"), _folder_value(run).alias("run")))
    return parsed.select("run", "i", "j", "v")


# DuckDB statements of the queries above.  The line pattern is the accepted
# shape; casts to BIGINT check the 64-bit range.
_PARSED_SQL = r"""
WITH s AS (SELECT path, file, line_no, line,
                  CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t
           FROM text_lines),
m AS (SELECT *, regexp_matches(t, '^\((?:[^,]*,)?-?[0-9]+,-?[0-9]+,-?[0-9]+\)$') AND NOT contains(t, chr(10)) AS shaped,
             string_split(t[2:length(t) - 1], ',') AS parts FROM s),
p AS (SELECT *, TRY_CAST(parts[len(parts) - 2] AS BIGINT) AS i, TRY_CAST(parts[len(parts) - 1] AS BIGINT) AS j,
             TRY_CAST(parts[len(parts)] AS BIGINT) AS v FROM m),
q AS (SELECT *, coalesce(shaped AND i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL, false) AS valid,
             CASE WHEN len(parts) = 4 THEN parts[1] END AS tag0 FROM p),
lines AS (SELECT path, file, line_no, line, valid, CASE WHEN valid THEN tag0 END AS tag,
                 CASE WHEN valid THEN i END AS i, CASE WHEN valid THEN j END AS j, CASE WHEN valid THEN v END AS v
          FROM q)
"""

INGEST_TEXT_MATRICES_SQL = _PARSED_SQL + "SELECT path, file, line_no, tag, i, j, v FROM lines WHERE valid"
QUARANTINE_BAD_LINES_SQL = _PARSED_SQL + "SELECT path, file, line_no, line FROM lines WHERE NOT valid"
TEXT_DIR_REPORT_SQL = _PARSED_SQL + """
SELECT path, count(*) AS lines, count(*) FILTER (WHERE valid AND tag IS NOT NULL) AS tagged,
       count(*) FILTER (WHERE valid AND tag IS NULL) AS plain, count(*) FILTER (WHERE NOT valid) AS malformed,
       count(DISTINCT file) AS files
FROM lines GROUP BY path
"""
TAG_MISMATCH_LINES_SQL = _PARSED_SQL + """
SELECT path, file, line_no, tag FROM lines
WHERE valid AND tag IS NOT NULL AND ((suffix(path, '/left') AND tag <> 'L') OR (suffix(path, '/right') AND tag <> 'R'))
"""
TEXT_MATRICES_SQL = _PARSED_SQL + "SELECT path, tag, i, j, v FROM lines WHERE valid"
MULTIPLY_TEXT_RUNS_SQL = _PARSED_SQL + """,
sided AS (SELECT *, regexp_extract(path, '^(.*)/(left|right)$', 1) AS run,
                 regexp_extract(path, '^(.*)/(left|right)$', 2) AS side FROM lines
          WHERE regexp_matches(path, '^(.*)/(left|right)$')),
runs AS (SELECT run FROM sided GROUP BY run HAVING count(DISTINCT side) = 2),
a AS (SELECT run, i, j, v FROM sided WHERE valid AND side = 'left' AND run IN (SELECT run FROM runs)),
b AS (SELECT run, i, j, v FROM sided WHERE valid AND side = 'right' AND run IN (SELECT run FROM runs))
SELECT a.run, a.i, b.j, CAST(SUM(a.v * b.v) AS BIGINT) AS v FROM a JOIN b ON a.run = b.run AND a.j = b.i
GROUP BY 1, 2, 3
"""
