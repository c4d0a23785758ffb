"""Chat transcripts seen from each participant, as training text with loss masks.

A dialogue between several people teaches a model more than one voice.  For every
participant the whole dialogue is rendered once, with that speaker as the assistant and
everybody else as a named user; the mask covers what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import materialize
from tessera.sources.tables import read_table

# Characters after which a dialogue goes on in a further part: more than a model reads at once.
PART_CHARS = 1_000_000
# Roles that give context and are nobody's voice.
CONTEXT_ROLES = ("system",)
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _head(name: Column | str) -> Column:
    return F.concat(F.lit(OPEN), name if isinstance(name, Column) else F.lit(name), F.lit("\n"))


def _running(column: str, *keys: str) -> Column:
    """Sum of ``column`` over the rows before this one, in message order within ``keys``."""
    before = Window.partitionBy(*keys).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(before), F.lit(0))


# Message order: by turn, those without one last; equal turns by role and text, equal messages by their row.
ORDER = ("late", "turn", "role", "text", "row")


def number_parts(said: DataFrame, part_chars: int) -> DataFrame:
    """``said`` with ``part``, which counts the full parts ahead of each message of its dialogue.

    All messages are sorted over all tasks.  A message's place is the length of its dialogue in earlier
    ranges of the sort plus that of the messages before it in its own range, so no task holds a whole dialogue.
    """
    n = int(said.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = said.repartitionByRange(n, "conv_id", *ORDER).withColumn("range", F.spark_partition_id())
    ranged = materialize(ranged, "message-ranges")
    sizes = ranged.groupBy("conv_id", "range").agg(F.sum("chars").alias("held"))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = sizes.select(F.col("conv_id").alias("c"), F.col("range").alias("r"), F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("ahead"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("range") == F.col("r"))
    place = F.col("ahead") + F.col("within")
    placed = ranged.withColumn("within", _running("chars", "conv_id", "range")).join(ahead, same)
    return placed.select(*said.columns, F.floor(place / part_chars).cast("int").alias("part"))


def perspectives(turns: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """``conv_id, speaker, part, n_messages, dialogue, mask`` for every participant of every dialogue.

    ``turns``: ``conv_id, turn, role, text``.  ``mask`` lists the ``start`` and ``end`` (code points, end exclusive)
    of the assistant's messages with their closing marks.  Messages follow by turn, then role, then text; those
    without a turn number come last.  Repeated messages all stay.  A null role speaks as "unknown", a null text is empty, and
    rows without a ``conv_id`` form one dialogue.  A dialogue is one part (0) up to about ``part_chars`` characters; a longer one
    goes on in further parts, each of them led by the dialogue's first system message if that came before.  Marks of the template inside a message are broken up.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"\s+", "_")
    text = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    context = F.col("role").isin(*CONTEXT_ROLES)
    said = turns.select("conv_id", F.col("turn").isNull().alias("late"), "turn", role.alias("role"), text.alias("text"))
    # Lengths of a message when somebody else speaks, and what its own speaker's view adds to that.
    head = F.when(context, _head("system")).otherwise(_head(F.concat(F.lit("user name="), F.col("role"))))
    said = said.select("*", head.alias("head"), F.monotonically_increasing_id().alias("row")).withColumn(
        "chars", F.char_length("head") + F.char_length("text") + len(CLOSE))
    said = materialize(said.withColumn("own_adds", F.when(context, 0).otherwise(
        F.char_length(_head("assistant")) - F.char_length("head"))), "messages")
    placed = number_parts(said, part_chars)
    start = _running("chars", "conv_id", "part") + _running("own_adds", "conv_id", "part", "role")
    message = F.struct(*ORDER, "head", start.alias("start"), (start + F.col("chars") + F.col("own_adds")).alias("end"))
    parts = placed.select("conv_id", "part", message.alias("message")).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list("message")).alias("messages"))
    about = said.groupBy(F.col("conv_id").alias("c")).agg(
        F.collect_set(F.when(~context, F.col("role"))).alias("speakers"),
        F.min(F.when(context, F.struct(*ORDER))).alias("system"))
    first = F.struct(*(F.col("messages")[0][name].alias(name) for name in ORDER))
    lead = F.when(F.col("system") < first, F.concat(_head("system"), F.col("system.text"), F.lit(CLOSE)))
    seen = parts.join(about, F.col("conv_id").eqNullSafe(F.col("c"))).select(
        "conv_id", F.explode("speakers").alias("speaker"), "part", "messages", F.coalesce(lead, F.lit("")).alias("lead"))
    line = lambda m: F.concat(F.when(m.role == F.col("speaker"), _head("assistant")).otherwise(m["head"]), m.text, F.lit(CLOSE))
    own = F.filter("messages", lambda m: m.role == F.col("speaker"))
    shift = F.char_length("lead")
    return seen.select(
        "conv_id", "speaker", "part", F.size("messages").alias("n_messages"),
        F.concat("lead", F.array_join(F.transform("messages", line), "")).alias("dialogue"),
        F.transform(own, lambda m: F.struct((m.start + shift).alias("start"), (m.end + shift).alias("end"))).alias("mask"),
    )


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every stored conversation from the view of each of its participants."""
    return perspectives(read_table(spark, root, "conversations"))
