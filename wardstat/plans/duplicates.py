"""Finding stays that are stored twice under different patient keys with slightly different values.

No key links the two rows, and no single column can be relied on. The ten values are split into three groups, and
rows meet if they agree on a whole group: two rows that differ in any two columns still agree on one of the three. How much it says that two rows agree on a column is learned from the table: agreeing on a bed type says
little, agreeing on the bill says much.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.schema import ENCOUNTER_COLUMNS, TEXT_COLUMNS
from wardstat.sources.tables import new_run_dir

VALUES = ENCOUNTER_COLUMNS[1:]
#: Columns that tell stays apart best. Rows that are empty in all of them aren't compared.
TELLING = ["admit_date", "discharge_date", "billing_amount", "health_insurance_amount", "followup_date", "doctor"]
#: Each group of columns on which rows meet, with the groups that split its large blocks: three that share no column
#: again, so that rows which differ in two columns still meet.
BLOCKS = [
    (
        ("billing_amount", "admit_date", "bed_occupancy"),
        [("health_insurance_amount", "diagnosis"), ("discharge_date", "feedback", "test"), ("followup_date", "doctor")],
    ),
    (
        ("health_insurance_amount", "discharge_date", "diagnosis"),
        [("billing_amount", "bed_occupancy"), ("admit_date", "feedback", "test"), ("followup_date", "doctor")],
    ),
    (
        ("followup_date", "doctor", "feedback", "test"),
        [("billing_amount", "bed_occupancy"), ("admit_date", "diagnosis"), ("health_insurance_amount", "discharge_date")],
    ),
]
#: Blocks of more rows are split again.
LARGE = 30
#: How many of the ten values two entries of one stay may differ in.
MOST_CHANGES = 2


def _same(c: str) -> Column:
    return F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))


def _hash(*values: Column | str) -> Column:
    """One number for the values, in which nulls count like any other value."""
    return F.xxhash64(*[x for v in values for x in (v, F.isnull(v))])


def _pairs_within(met: DataFrame) -> DataFrame:
    agree = sum((F.when(_same(c), 1 << i).otherwise(0) for i, c in enumerate(VALUES)), F.lit(0))
    filled = sum((F.when(F.col(f"a.{c}").isNotNull(), 1 << i).otherwise(0) for i, c in enumerate(VALUES)), F.lit(0))
    pairs = met.alias("a").join(met.alias("b"), "key").where("a.patient_id > b.patient_id")
    return pairs.select(F.col("a.patient_id").alias("greater"), F.col("b.patient_id").alias("lesser"), agree.alias("agree"), agree.bitwiseAND(filled).alias("told"))


def candidate_pairs(rows: DataFrame) -> DataFrame:
    """(greater, lesser, agree, told): pairs of rows that share a block, the columns that they agree on, and those of
    them that hold a value, as bits.

    Rows are shuffled once by block, and pairs are formed where they then lie; only those of large blocks move again.
    """
    # The lowest two bits of a key name its block.
    keys = [_hash(*block).bitwiseAND(~3).bitwiseOR(i) for i, (block, _) in enumerate(BLOCKS)]
    told = rows.where(F.coalesce(*[F.col(c).cast("string") for c in TELLING]).isNotNull())
    placed = told.select("patient_id", *VALUES, F.explode(F.array(*keys)).alias("key"))
    sizes = placed.groupBy("key").agg(F.count("*").alias("n"))
    small = placed.join(sizes.where(F.col("n").between(2, LARGE)).select("key"), "key")
    large = placed.join(sizes.where(F.col("n") > LARGE).select("key"), "key")
    finer = F.array(*[F.array(*[_hash("key", *group) for group in groups]) for _, groups in BLOCKS])[F.col("key").bitwiseAND(3).cast("int")]
    split = large.select("patient_id", *VALUES, F.explode(finer).alias("key"))
    return _pairs_within(small).unionByName(_pairs_within(split)).distinct()


def agreement_weights(rows: DataFrame) -> list[float]:
    """For each of VALUES, in bits, how unlikely two rows drawn at random are to agree on it."""
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("value")) for i, c in enumerate(VALUES)])).alias("cell")
    counts = rows.select(cells).where("cell.value is not null").groupBy("cell").agg(F.count("*").cast("double").alias("n"))
    shares = {x.i: x.share for x in counts.groupBy("cell.i").agg((F.sum(F.col("n") * F.col("n")) / (F.sum("n") * F.sum("n"))).alias("share")).collect()}
    return [-math.log2(shares.get(i, 1.0)) for i in range(len(VALUES))]


def link_duplicate_stays(rows: DataFrame) -> DataFrame:
    """(patient_id, other_id): pairs of rows judged to be the same stay, the greater key first.

    Only the ten values besides the key count, text ignoring case; null agrees with null but tells nothing. Rows are the same stay if
    they differ in at most MOST_CHANGES values, and if what they agree on is so rare that the table would form
    fewer such pairs by chance than it holds copies. So rows that are mostly empty aren't linked.
    """
    folded = rows.select("patient_id", *[F.lower(c).alias(c) if c in TEXT_COLUMNS else c for c in VALUES])
    path = new_run_dir(rows.sparkSession, "duplicates")
    candidate_pairs(folded).where(F.bit_count("agree") >= len(VALUES) - MOST_CHANGES).write.parquet(path)
    pairs = rows.sparkSession.read.parquet(path)
    patterns = {x.told: x["count"] for x in pairs.groupBy("told").count().collect()}
    weights = agreement_weights(folded)
    least = 2 * math.log2(max(1, folded.count())) - math.log2(max(1, sum(patterns.values())))
    linked = [p for p in patterns if sum(w for i, w in enumerate(weights) if p >> i & 1) >= least]
    return pairs.where(F.col("told").isin(linked)).select(F.col("greater").alias("patient_id"), F.col("lesser").alias("other_id"))


def link_quality(links: DataFrame, true_pairs: DataFrame) -> DataFrame:
    """One row: the share of `links` that are among `true_pairs`, and the share of those that were found."""
    keys = ["patient_id", "other_id"]
    both = links.select(*keys, F.lit(1).alias("found")).join(true_pairs.select(*keys, F.lit(1).alias("right")), keys, "full")
    hit = F.count_if(F.col("found").isNotNull() & F.col("right").isNotNull())
    return both.agg((hit / F.nullif(F.count("found"), F.lit(0))).alias("right_links"), (hit / F.nullif(F.count("right"), F.lit(0))).alias("copies_found"))
