"""One spelling per case-folded text value: the dictionary and its application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.schema import TEXT_COLUMNS



def canonical_spellings(enc: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Per text column and lower-cased value: the chosen spelling, its variants and rows.

    The four columns are stacked into (column_name, value) in one scan, counted per exact value
    with a hash aggregate, then folded; the spelling is the smallest exact value.
    """
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    cells = enc.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, value)")).where(
        F.col("value").isNotNull()
    )
    exact = cells.groupBy("column_name", "value").agg(F.count("*").alias("_n"))
    return exact.groupBy("column_name", F.lower("value").alias("folded")).agg(
        F.min("value").alias("spelling"),
        F.count("*").cast("long").alias("variants"),
        F.sum("_n").cast("long").alias("row_count"),
    )


def apply_spellings(enc: DataFrame, dictionary: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Replaces each text value by its group's spelling from a (column_name, folded, spelling) dictionary.

    Spark broadcasts a column's part when it is small, so the rows are then rewritten without a shuffle.
    """
    small = dictionary.select("column_name", "folded", "spelling")
    out = enc
    for c in columns:
        d = small.where(F.col("column_name") == c).select(
            F.col("folded").alias(f"_f_{c}"), F.col("spelling").alias(f"_s_{c}")
        )
        out = out.withColumn(f"_f_{c}", F.lower(c)).join(d, f"_f_{c}", "left").select(
            *[F.coalesce(f"_s_{c}", c).alias(c) if x == c else F.col(x) for x in enc.columns]
        )
    return out
