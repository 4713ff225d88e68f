"""Merging revised rows into current tables, replacing only the partitions that a batch touches.

Merges are a union of the current rows with a batch, then one aggregation by
key that keeps the winning row. The winner is chosen by a total order on the
row's own columns, so the result is the same whatever order batches arrive in,
and merging a batch twice changes nothing: a merge that stops part-way is
simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from envpanel.session import mark_complete, open_run, path_exists, remove_own

READING_KEY = ["site_id", "parameter_code", "poc", "sample_duration", "day"]


class MergeTable:
    """A Parquet table at ``path`` that batches are merged into, partitioned by the SQL expression ``part`` of its columns.

    All rows of a key must fall into one partition.
    """

    PART = "part"

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, part: str):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _parts(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            # Known to be empty when a merge is planned, so nothing is joined with it.
            return self.spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema], F.lit(0).alias(self.PART))
        return self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(self.PART, T.IntegerType())])).parquet(self.path)

    def read(self) -> DataFrame:
        return self._parts().drop(self.PART)

    def beside(self, rows: DataFrame) -> DataFrame:
        """The current rows of the partitions that ``rows`` fall into; no other files are read."""
        if not path_exists(self.spark, self.path):
            return self.read()
        self._staging()
        touched = [r[0] for r in rows.select(F.expr(self.part).cast("int")).distinct().collect()]
        here = F.col(self.PART).isin(touched)
        return self._parts().where(here | F.col(self.PART).isNull() if None in touched else here).drop(self.PART)

    def _put(self, rows: DataFrame) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.PART).parquet(self.path)

    def _staging(self) -> str:
        """The folder for the next rows. Rows of a run that stopped while it put them into the table are put there first."""
        folder = open_run(self.spark, f"{self.path}-staged")
        if path_exists(self.spark, f"{folder}/_SUCCESS"):
            self._put(self.spark.read.parquet(folder))
            mark_complete(self.spark, folder)
            return self._staging()
        return folder

    def replace(self, rows: DataFrame) -> DataFrame:
        """Put ``rows`` in the place of the partitions that they fall into, and return the whole table.

        They are written beside an existing table first: a stop while files are exchanged loses nothing.
        """
        # By partition: else every task would leave a file in each.
        new = rows.select(self.schema.names).withColumn(self.PART, F.expr(self.part).cast("int")).repartition(F.col(self.PART))
        if path_exists(self.spark, self.path):
            staged = self._staging()
            new.write.mode("overwrite").parquet(staged)
            self._put(self.spark.read.schema(new.schema).parquet(staged))
            remove_own(self.spark, staged)
        else:
            self._put(new)
        return self.read()


def latest_readings(rows: DataFrame) -> DataFrame:
    """One row per reading key: the latest ``changed`` wins; ties go to the greatest value, NULL last.

    ``rows`` has the key, ``measure``, ``value`` and ``changed``; exact repeats count once.
    """
    order = F.struct(F.col("changed"), F.col("value").isNotNull(), F.col("value"), F.col("measure"))
    best = rows.groupBy(*READING_KEY).agg(F.max(order).alias("__best"))
    return best.select(
        *READING_KEY,
        F.col("__best.measure").alias("measure"),
        F.col("__best.value").alias("value"),
        F.col("__best.changed").alias("changed"),
    )


def merge_readings(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current readings with a batch of typed readings merged in by reading key."""
    cols = [*READING_KEY, "measure", "value", "changed"]
    rows = batch.select(*cols) if current is None else current.select(*cols).unionByName(batch.select(*cols))
    return latest_readings(rows)


def latest_by(rows: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (rows tied there are copies)."""
    best = rows.groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("__best"), F.max(order).alias(order))
    return best.select(key, order, *[F.col(f"__best.{c}").alias(c) for c in columns])


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """The current table with a batch merged in: per ``key``, the row with the greatest ``order`` wins."""
    cols = [key, order, *columns]
    rows = batch.select(*cols) if current is None else current.select(*cols).unionByName(batch.select(*cols))
    return latest_by(rows, key, order, columns)


def merge_distinct(current: DataFrame | None, batch: DataFrame, columns: list[str]) -> DataFrame:
    """Union with a batch, keeping each distinct row once."""
    rows = batch.select(*columns) if current is None else current.select(*columns).unionByName(batch.select(*columns))
    return rows.distinct()


def upsert(current: DataFrame, changed: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``changed`` replace the current rows with the same keys; other current rows stay."""
    return current.join(changed.select(*keys), keys, "left_anti").unionByName(changed.select(*current.columns))
