"""Close spellings among delivered text values, found without comparing all of them with each other.

Two values at most d characters apart have a text in common that each gives by deleting up to d of its own
characters. So values meet by these shortened texts, and only those that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.parsing import is_blank
from wardstat.schema import TEXT_COLUMNS

MAX_DISTANCE = 2


def shortened(value: Column, most: int) -> Column:
    """All texts that `value` gives by deleting up to `most` characters, itself included."""
    found = F.array(value)
    for _ in range(most):
        less = F.flatten(F.transform(found, lambda x: F.transform(F.sequence(F.lit(1), F.greatest(F.length(x), F.lit(1))), lambda i: F.concat(F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.length(x))))))
        found = F.array_distinct(F.concat(found, less))
    return found


def suggest_spelling_corrections(lines: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs of different values of a column at most `max_distance` insertions, deletions or replacements apart.

    Values are lower-cased. `likely_meant` is the one on more lines; on equal counts, the later in code point
    order. Lines are counted per value first, so the work grows with the number of spellings, not of lines.
    The shortened texts are merged, since a broadcast gathers all of them, some hundreds per spelling, in the driver.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(~is_blank(c), F.lower(c)).alias("value")) for c in TEXT_COLUMNS]))
    values = lines.select(cells.alias("cell")).select("cell.*").where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("lines"))
    near = values.select("column_name", F.struct("lines", "value").alias("spelling"), F.explode(shortened(F.col("value"), max_distance)).alias("short"))
    pairs = near.alias("a").join(near.alias("b").hint("merge"), ["column_name", "short"]).where("a.spelling < b.spelling")
    pairs = pairs.select("column_name", F.col("a.spelling").alias("rare"), F.col("b.spelling").alias("common")).distinct()
    distance = F.levenshtein("rare.value", "common.value", max_distance)
    return pairs.withColumn("distance", distance).where("distance >= 0").select(
        "column_name", F.col("rare.value").alias("value"), F.col("common.value").alias("likely_meant"), "distance", F.col("rare.lines").alias("value_lines"), F.col("common.lines").alias("meant_lines")
    )
