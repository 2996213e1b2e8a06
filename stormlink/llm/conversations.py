"""Chat logs as training text, without the snapshots that longer logs repeat.

Chat services often log a conversation anew after every turn, so each log is the beginning of
the next. Every beginning of every conversation gets a rolling hash of its turns; a conversation
whose whole hash is a beginning of a longer one goes, of equal ones the smallest id stays, and
the rest is rendered with role marks.

A conversation is numbered and hashed in blocks of turns, so one endless log doesn't end up in
a single task, and its text comes in parts of at most ``BLOCK`` turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlink.tables import kept_table, read_table

BLOCK = 256
_KEYS = ("first_hash", "second_hash")


def _with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``rank`` (from 1) in its conversation and the hashes of all turns up to it."""
    named = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = named.where("conv_id IS NOT NULL").distinct().withColumn("block", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1)))
    blocks = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    offsets = rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("n")).select("conv_id", "block", F.coalesce(F.sum("n").over(blocks), F.lit(0)).alias("offset"))
    ranked = rows.join(offsets, ["conv_id", "block"]).withColumn("rank", F.col("offset") + F.row_number().over(within)).drop("offset")
    ranked = ranked.withColumns({key: F.xxhash64(F.lit(key), "rank", "role", "text") for key in _KEYS})
    earlier = ranked.groupBy("conv_id", "block").agg(*(F.bit_xor(key).alias(key) for key in _KEYS))
    earlier = earlier.select("conv_id", "block", *(F.coalesce(F.bit_xor(key).over(blocks), F.lit(0)).alias(f"before_{key}") for key in _KEYS))
    sofar = within.rowsBetween(Window.unboundedPreceding, 0)
    joined = ranked.join(earlier, ["conv_id", "block"])
    return joined.select("conv_id", "rank", "role", "text", *(F.bit_xor(key).over(sofar).bitwiseXOR(F.col(f"before_{key}")).alias(key) for key in _KEYS))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Render the conversations of ``turns(conv_id, turn, role, text)`` that no other one extends.

    Returns ``conv_id``, ``part`` (from 0), ``n_turns`` and ``text``. Repeated rows count once;
    turns with equal numbers follow in the order of role and text, those without a number come
    first. Rows without ``conv_id`` belong to no conversation. Null roles and texts are empty.
    """
    hashed = kept_table(_with_prefix_hashes(turns), "turn_hashes")
    lengths = hashed.groupBy("conv_id").agg(F.max("rank").alias("n"))
    beginnings = hashed.select("conv_id", "rank", *_KEYS).join(lengths, "conv_id")
    whole = beginnings.where("rank = n").groupBy("rank", *_KEYS).agg(F.min("conv_id").alias("conv_id"))
    kept = whole.join(beginnings.where("rank < n").select("rank", *_KEYS).distinct(), ["rank", *_KEYS], "left_anti").select("conv_id")
    line = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n<|end|>\n"))
    parts = hashed.join(kept, "conv_id").groupBy("conv_id", F.floor((F.col("rank") - 1) / BLOCK).cast("int").alias("part")).agg(F.array_sort(F.collect_list(F.struct("rank", line.alias("line")))).alias("lines"))
    return parts.select("conv_id", "part", F.size("lines").alias("n_turns"), F.array_join("lines.line", "").alias("text"))


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations that are no snapshot of a longer one, as training text."""
    return maximal_conversations(read_table(spark, folder, "conversations"))
