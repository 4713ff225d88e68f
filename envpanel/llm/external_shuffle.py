"""Deal records into shards in random order, by a two-pass external shuffle with DataFrame functions only.

The first pass scatters the records by a seeded hash into buckets small enough for memory. The
second shuffles each bucket by itself and writes it. Buckets follow each other, so that a record's
place among all is known from its bucket's first place, and the shards are even cuts of this order.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envpanel.llm import corpus
from envpanel.session import checkpoint_root

BUCKET_BYTES = 24 << 20
ROW_BYTES = 100  # what a record takes besides its text


def write_shards(records: DataFrame, path: str, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES, most_buckets: int = 1_000_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all ``records`` to the new folder ``path`` in random order, one subfolder a shard, and read them back.

    The result has the columns of ``records`` and shard (from 0) and slot (the place in the shard,
    from 0, without gaps), which replace columns of those names. Shards differ by one record at
    most; files hold their records by slot. The same records, seed and number of shards give the
    same order on any cluster, except that rows that share a key may swap places. Nulls are allowed
    anywhere; an empty table gives an empty result.

    Each bucket takes about ``bucket_bytes`` of text; with over ``most_buckets``, whose first places
    every task gets to see, buckets grow instead.
    """
    kept = records.drop("shard", "slot")
    size = F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)) + ROW_BYTES
    rows, total = kept.agg(F.count("*"), F.sum(size)).first()
    buckets = min(math.ceil((total or 0) / bucket_bytes), most_buckets) or 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")), F.lit(buckets)).cast("int")

    counts = kept.groupBy(bucket.alias("__bucket")).agg(F.count("*").alias("n"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)  # over one row a bucket
    firsts = counts.select("__bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__first"))

    scattered = kept.withColumn("__bucket", bucket).repartition(buckets, "__bucket").sortWithinPartitions("__bucket", F.col(f"`{id_col}`"))
    whole = scattered.groupBy("__bucket").agg(F.collect_list(F.struct(*(F.col(f"`{c}`") for c in kept.columns))).alias("__records"))
    placed = (
        whole.join(F.broadcast(firsts), "__bucket")
        .select("__first", F.posexplode(F.shuffle("__records", seed)).alias("__at", "__record"))
        .withColumn("__place", F.col("__first") + F.col("__at"))
        .withColumn("shard", F.expr(f"cast(__place * {shards} div {max(rows, 1)} as int)"))
        # The shard's first place is the least that the line above gives to it.
        .withColumn("slot", F.col("__place") - F.expr(f"(shard * {max(rows, 1)}L + {shards - 1}) div {shards}"))
    )
    placed.select("__record.*", "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    kinds = placed.select("__record.*", "slot", "shard").schema
    return records.sparkSession.read.schema(kinds).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies once all are shuffled into eight shards of equal counts."""
    path = f"{checkpoint_root(spark)}/envpanel/llm/shards-{uuid.uuid4().hex}"
    text = F.coalesce("text", F.lit(""))
    return write_shards(corpus.table(spark, data_dir, "documents"), path, 8).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
