"""Cutting a corpus into shards of limited size by extendible hashing.

Every document has a 62-bit address: hash bits of its key, then bits that tell
repeated keys apart.  A shard is a prefix of the address.  The directory starts
with one bucket for everything, and only buckets over the byte limit split on another bit.
A round sums the bytes of address cells and settles all splits down to
their depth; only what is still too large goes to another round with longer cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import broadcast_if_small, materialize
from tessera.sources.tables import read_table

KEY_BITS = 42
COPY_BITS = 20
ADDRESS_BITS = KEY_BITS + COPY_BITS
# Bits that the first round looks at beyond those that average buckets need.
SPARE_BITS = 4
# Bits that each further round adds.
MORE_BITS = 10
SHARD_BYTES = 16 << 20


def addresses(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, address`` of every row.

    The bits for repeated keys come from the row's place in the input, so
    the result must be written before it is used twice.
    """
    copy = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND((1 << COPY_BITS) - 1)
    key = F.xxhash64("doc_id").bitwiseAND((1 << KEY_BITS) - 1)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), F.shiftleft(key, COPY_BITS).bitwiseOR(copy).alias("address"))


def split_buckets(rows: DataFrame, start: int, depth: int, limit: int) -> DataFrame:
    """``cell, bits, shard_bytes, settled`` for every occupied cell of ``depth`` address bits.

    Buckets of ``start`` bits split until they hold at most ``limit`` bytes or a single document;
    ``bits`` is the length of the bucket's prefix.  ``settled`` is false where even the cell is too large.
    """
    cell = F.shiftright("address", ADDRESS_BITS - depth).alias("cell")
    cells = rows.groupBy(cell).agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_docs"))
    nested = materialize(cells, "shard-cells").withColumn("bits", F.explode(F.sequence(F.lit(start), F.lit(depth))))
    nested = nested.withColumn("bucket", F.expr(f"shiftright(cell, {depth} - bits)"))
    sums = nested.groupBy("bits", "bucket").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_docs").alias("n_docs"))
    settled = (F.col("shard_bytes") <= limit) | (F.col("n_docs") == 1)
    ends = sums.select("bits", "bucket", "shard_bytes", settled.alias("settled")).where(
        F.col("settled") | (F.col("bits") == depth)
    )
    first = nested.select("cell", "bits", "bucket").join(ends, ["bits", "bucket"]).groupBy("cell").agg(
        F.min(F.struct("bits", "shard_bytes", "settled")).alias("end")
    )
    return first.select("cell", "end.*")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, n_bytes, shard, shard_bytes`` for every row of ``docs``.

    ``shard`` is the address prefix as a string of bits, empty when one shard holds
    everything.  No shard exceeds ``limit`` bytes of text, except that a longer
    document has a shard of its own.  Null texts have no bytes; rows with a null or repeated
    ``doc_id`` are spread like any others once their bucket is too large.
    """
    rows = materialize(addresses(docs), "shard-addresses")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    start, depth = 0, min(ADDRESS_BITS, (total // limit).bit_length() + SPARE_BITS)
    shards = None
    while True:
        splits = materialize(split_buckets(rows, start, depth, limit), "shard-splits")
        placed = rows.withColumn("cell", F.shiftright("address", ADDRESS_BITS - depth)).join(
            broadcast_if_small(splits), "cell"
        )
        last = depth == ADDRESS_BITS or splits.where(~F.col("settled")).isEmpty()
        address = F.lpad(F.bin("address"), ADDRESS_BITS, "0")
        part = (placed if last else placed.where("settled")).select(
            "doc_id", "n_bytes", F.substr(address, F.lit(1), F.col("bits")).alias("shard"), "shard_bytes"
        )
        shards = part if shards is None else shards.unionByName(part)
        if last:
            return shards
        rows = materialize(placed.where(~F.col("settled")).select("doc_id", "n_bytes", "address"), "shard-rest")
        start, depth = depth, min(ADDRESS_BITS, depth + MORE_BITS)


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write every row of ``docs`` once, as one folder ``shard=<bits>`` for each shard; a column ``shard`` of ``docs`` is replaced."""
    rows = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("doc_id")), "numbered-rows")
    shards = assign_shards(rows.select("doc_id", "row.text"), limit).select("doc_id", "shard")
    columns = [F.col("row")[name].alias(name) for name in docs.columns if name != "shard"]
    rows.join(shards, "doc_id").select(*columns, "shard").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every stored document."""
    return assign_shards(read_table(spark, root, "documents"))
