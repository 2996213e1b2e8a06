"""Shuffling a corpus of any size into equal shards, in two passes.

The first pass scatters the documents into buckets by a seeded hash; a bucket is about as large
as one task can well handle. The second one draws each bucket's order with a Fisher-Yates shuffle
and writes the documents in that order. Buckets follow one another, so every document has one
place in the whole shuffled corpus, and the shards are equal stretches of it.

Only the drawn order of a bucket, a list of numbers, is held in memory, never its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormlink.session import new_output_path
from stormlink.tables import read_table

SHARDS = 24
BUCKET_BYTES, BUCKET_ROWS = 32 << 20, 1 << 20
#: Buckets that one task shuffles, on average, once there are more tasks than the session's usual number.
BUCKETS_PER_TASK = 8
#: Buckets whose orders one task draws. A fixed number makes the orders depend on the seed alone.
ORDERS_PER_TASK = 64


def drawn_orders(spark: SparkSession, counts: list[tuple[int, int]], buckets: int, seed: int) -> DataFrame:
    """For each bucket that ``counts`` gives a size: its first place in the corpus and its documents' order."""
    starts, before = [], 0
    for bucket, n in sorted(counts):
        starts.append((bucket, before, n))
        before += n
    table = spark.createDataFrame(starts, "bucket bigint, start bigint, n int")
    tasks = -(-buckets // ORDERS_PER_TASK)
    order = F.shuffle(F.sequence(F.lit(0), F.col("n") - 1), F.lit(seed))
    return spark.range(0, buckets, 1, tasks).withColumnRenamed("id", "bucket").join(F.broadcast(table), "bucket").select("bucket", "start", order.alias("order"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", seed: int = 12,
                 bucket_bytes: int = BUCKET_BYTES, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Write all documents in random order as ``path/shard=K`` and return the written table.

    It has all columns of ``docs``, the document's ``shard`` (from 0) and its ``slot`` there, gapless
    from 0; columns of ``docs`` with these two names are replaced. Numbers of documents differ by
    one at most. The same ids, texts' sizes and ``seed`` give the same order, however the rows are spread.
    Null and empty texts count as rows like any other. Rows with equal or null ids share a bucket
    and have an open order among each other. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("bigint") + 8
    rows, total = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    buckets = max(1, -(-total // bucket_bytes), -(-rows // bucket_rows))
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    counts = docs.groupBy(F.pmod(draw, F.lit(buckets)).alias("bucket")).count().collect()
    orders = drawn_orders(spark, [(r["bucket"], r["count"]) for r in counts], buckets, seed)

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    scattered = docs.select(F.struct(*kept).alias("row"), F.col(id_col).alias("id"), draw.alias("draw"), F.pmod(draw, F.lit(buckets)).alias("bucket"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), buckets // BUCKETS_PER_TASK)
    numbered = scattered.repartition(tasks, "bucket").withColumn("number", F.row_number().over(Window.partitionBy("bucket").orderBy("draw", "id")))
    place = F.col("start") + F.get("order", F.col("number") - 1)
    placed = numbered.join(orders, "bucket").select("row", place.alias("place"))

    least, longer = divmod(rows, shards)
    edge = longer * (least + 1)
    after = F.col("place") - edge
    shard = F.when(after < 0, F.floor(F.col("place") / (least + 1))).otherwise(longer + F.floor(after / max(1, least)))
    slot = F.when(after < 0, F.col("place") % (least + 1)).otherwise(after % max(1, least))
    out = placed.select("row.*", slot.cast("bigint").alias("slot"), shard.cast("int").alias("shard"))
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(out.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle all documents into shards and list where each one went, with its size and checksum."""
    shards = write_shards(read_table(spark, folder, "documents"), new_output_path(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id", (F.octet_length(text).cast("bigint") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
