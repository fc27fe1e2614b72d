"""A compact stored summary of a key column that tells which keys may be in it.

The summary is a Bloom filter cut into buckets of 256 bits. A key's hash picks one bucket and one bit in each of
its eight words, so that building it is one aggregate with map-side combining, and asking it is one join on
the bucket. It takes under two bytes for each key and says "maybe" for about one in 400 keys that are not
there. Later keys are added to the same buckets as a further part, without reading the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS_PER_KEY = 14
#: With fewer bits than this for each key, more than one absent key in a hundred would get a "maybe".
LEAST_BITS_PER_KEY = 11
BUCKET_BITS = 256
WORDS = [f"word_{i}" for i in range(BUCKET_BITS // 32)]


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def _bits(key: str) -> list[Column]:
    """The bit that a key sets in each word of its bucket, from a second hash."""
    return [F.expr(f"shiftleft(1, cast(shiftrightunsigned(xxhash64({key}, 1), {5 * i}) & 31 as int))").alias(w) for i, w in enumerate(WORDS)]


def _write(keys: DataFrame, key: str, folder: str, part: int, buckets: int, count: int) -> None:
    words = keys.where(F.col(key).isNotNull()).select(_bucket(key, buckets), *_bits(key))
    words = words.groupBy("bucket").agg(*[F.bit_or(w).alias(w) for w in WORDS]).sortWithinPartitions("bucket")
    words.withColumns({"buckets": F.lit(buckets), "keys": F.lit(count).cast("long")}).write.mode("overwrite").parquet(f"{folder}/part={part}")


def build_key_summary(keys: DataFrame, key: str, folder: str) -> None:
    """Stores the summary of the column `key` in the new `folder`."""
    count = keys.where(F.col(key).isNotNull()).count()
    _write(keys, key, folder, 0, count * BITS_PER_KEY // BUCKET_BITS + 1, count)


def _parts(spark: SparkSession, folder: str) -> tuple[int, int, int]:
    """How many parts the summary has, its buckets, and the keys it holds."""
    parts = spark.read.parquet(folder).groupBy("part").agg(F.max("buckets").alias("buckets"), F.max("keys").alias("keys"))
    row = parts.agg(F.coalesce(F.max("part") + 1, F.lit(1)), F.max("buckets"), F.sum("keys")).first()
    return row[0], row[1] or 1, row[2] or 0


def extend_key_summary(keys: DataFrame, key: str, folder: str) -> bool:
    """Adds keys to the stored summary, reading none of the earlier ones.

    Returns False and adds nothing once the summary is too full for that many more; then build a new one.
    """
    parts, buckets, held = _parts(keys.sparkSession, folder)
    count = keys.where(F.col(key).isNotNull()).count()
    if (held + count) * LEAST_BITS_PER_KEY > max(buckets * BUCKET_BITS, 1 << 13):
        return False
    _write(keys, key, folder, parts, buckets, count)
    return True


def may_be_stored(keys: DataFrame, key: str, folder: str) -> DataFrame:
    """`keys` with `may_be_stored`: true for every key of the summary, false for nearly all others."""
    spark = keys.sparkSession
    _, buckets, _ = _parts(spark, folder)
    words = spark.read.parquet(folder).groupBy("bucket").agg(*[F.bit_or(w).alias(w) for w in WORDS])
    hit = F.lit(True)
    for word, bit in zip(WORDS, _bits(key)):
        hit = hit & (F.col(word).bitwiseAND(bit) != 0)
    asked = keys.withColumn("bucket", _bucket(key, buckets))
    return asked.join(words, "bucket", "left").select(*keys.columns, F.coalesce(hit, F.lit(False)).alias("may_be_stored"))
