"""Reading the corpus tables and running functions over Arrow batches of texts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from envpanel.session import checkpoint_root, ensure_package_on_workers

TEXTS_AT_ONCE = 500
WORD = r"[^\x20\x09-\x0D]+"
MARKS = 1 << 24


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", more: Sequence[str] = ()) -> DataFrame:
    """Only the key and the text, under fixed names, so that no other column can clash, and the columns ``more``; null texts are empty."""
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), *more)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared checkpoint folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/envpanel/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def possibly_in(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose doc_id isn't in ``keys``, found without a shuffle.

    The keys' hashes are marked in a bitmap of :data:`MARKS` bits, whatever their number, which every task gets.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    bits = keys.groupBy(F.shiftright(place, 6).alias("__word")).agg(F.expr(f"bit_or(shiftleft(1L, cast(pmod(xxhash64(doc_id), {MARKS}) & 63 as int)))").alias("__bits"))
    return docs.join(F.broadcast(bits), F.shiftright(place, 6) == F.col("__word")).filter(F.expr(f"getbit(__bits, cast(pmod(xxhash64(doc_id), {MARKS}) & 63 as int)) = 1")).select(docs.columns)


def even_sample(rows: DataFrame, group: str, most: int) -> DataFrame:
    """About ``most`` of ``rows``, chosen by the hash of doc_id: from each ``group`` as many, or all if it has fewer.

    So a rare group isn't crowded out by common ones. ``rows`` is read more than once.
    """
    sizes = rows.groupBy(F.col(group).alias("sampled")).agg(F.count("*").alias("size"))
    steps = sorted(tuple(r) for r in sizes.groupBy("size").agg(F.count("*")).collect())
    left, groups = most, sum(n for _, n in steps)
    for size, n in steps:
        if size * groups > left:
            break
        left, groups = left - size * n, groups - n
    else:
        return rows
    each = left / groups
    larger = sizes.filter(F.col("size") > each)
    if each >= 1:
        larger = F.broadcast(larger)  # no more than ``most`` groups
    place = F.pmod(F.xxhash64("doc_id"), F.lit(2**31)) / 2**31
    return rows.join(larger, F.col(group).eqNullSafe(F.col("sampled")), "left").filter(F.col("size").isNull() | (place * F.col("size") < each)).select(rows.columns)


def lower_ascii(text):
    """Lower-case the letters A to Z only, as a Column expression."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def map_texts(docs: DataFrame, rows_of: Callable[[list, list[str]], dict[str, list]], schema: str) -> DataFrame:
    """Apply ``rows_of(ids, texts) -> columns`` to an :func:`id_and_text` frame, :data:`TEXTS_AT_ONCE` rows at a time.

    What is made of a text can be many times its size, so a whole Arrow batch of it may not fit beside the others.
    """
    ensure_package_on_workers(docs.sparkSession)
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(start, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_pydict(rows_of(batch.column(0).to_pylist(), batch.column(1).to_pylist()), types)

    return docs.mapInArrow(run, schema)
