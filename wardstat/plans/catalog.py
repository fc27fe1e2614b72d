"""Jobs over the stored encounter table as a whole: profiling, spellings, layout and derived tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstat.functions.exprs import admit_year
from wardstat.operators.spellings import canonical_spellings
from wardstat.plans.ingest import unify_spellings
from wardstat.plans import reports
from wardstat.schema import ENCOUNTER_COLUMNS, ENCOUNTER_SCHEMA, TEXT_COLUMNS
from wardstat.sources.store import EncounterStore
from wardstat.sources.tables import append_table, describe, ensure_database, materialize, reset_table, run_sql

PREVIEW_ROWS = 6
BED_TABLE = "bed_occupancy_analysis"
ENCOUNTER_TABLE = "encounter_records"
# Dates after this day are taken for typing errors.
LAST_PLAUSIBLE_DAY = date(2025, 12, 31)

# The first report, as a user would type it against the registered table.
DEFAULT_ADHOC_SQL = """
SELECT date_format(admit_date, 'yyyy-MM') AS month, count(*) AS monthly_patient_admissions
FROM encounters
GROUP BY date_format(admit_date, 'yyyy-MM')
ORDER BY month
"""


def profile_encounters(enc: DataFrame) -> DataFrame:
    """Each column's stored type and how many rows fill it, from one aggregate pass."""
    agg = enc.agg(F.count("*").alias("_total"), *[F.count(c).alias(c) for c in enc.columns])
    types = {f.name: f.dataType.simpleString() for f in enc.schema.fields}
    pairs = ", ".join(f"'{c}', '{types[c]}', `{c}`" for c in enc.columns)
    return agg.select(
        F.expr(f"stack({len(enc.columns)}, {pairs}) as (column_name, data_type, non_null)"),
        F.col("_total").alias("total_rows"),
    ).select("column_name", "data_type", F.col("non_null").cast("long"), F.col("total_rows").cast("long"))


def describe_encounters(enc: DataFrame) -> DataFrame:
    """Column positions, names and types of the stored table, from its schema alone."""
    return describe(enc)


def preview_encounters(enc: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The n stored rows with the smallest patient keys (a top-n, no full sort)."""
    return enc.orderBy("patient_id").limit(n)


def normalize_encounter_spellings(store: EncounterStore) -> DataFrame:
    """Rewrites the store's table with one spelling per case-folded value and column.

    The rewrite is written in full before one commit replaces the table, so readers see either
    the old table or the complete new one.
    """
    enc = store.table()
    rows, dictionary = unify_spellings(enc)
    store.rewrite(rows, dictionary)
    dictionary.unpersist()
    return store.table()


def write_encounters_by_year(enc: DataFrame, path: str) -> DataFrame:
    """Writes the table to `path` split into one folder per admission year, replacing it.

    Null admission dates go to a partition of their own. Rows are rebalanced by year first, which
    gives each year few files and spreads a busy one over several tasks.
    """
    out = enc.select(*ENCOUNTER_COLUMNS, admit_year().alias("admit_year"))
    out.hint("rebalance", "admit_year").write.mode("overwrite").partitionBy("admit_year").parquet(path)
    schema = T.StructType(ENCOUNTER_SCHEMA.fields + [T.StructField("admit_year", T.IntegerType())])
    return enc.sparkSession.read.schema(schema).parquet(path)


def rebuild_bed_occupancy_table(enc: DataFrame, name: str = BED_TABLE) -> DataFrame:
    """Replaces the catalog table `name` with bed_flow, stored sorted by month, nulls first."""
    materialize(reports.bed_flow(enc), name)
    return enc.sparkSession.table(name)


def adhoc_encounter_sql(spark: SparkSession, enc: DataFrame, text: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    """Runs a user's Spark SQL with the encounter table registered as the view `encounters`."""
    return run_sql(spark, text, {"encounters": enc})


def recreate_encounter_table(enc: DataFrame, database: str, name: str = ENCOUNTER_TABLE) -> DataFrame:
    """Makes `database` current, replaces its table `name` by an empty one of declared types, and fills it."""
    spark = enc.sparkSession
    ensure_database(spark, database)
    reset_table(spark, name)
    append_table(enc, name)
    return spark.table(name)


def implausible_encounters(enc: DataFrame, last_day: date = LAST_PLAUSIBLE_DAY) -> DataFrame:
    """Encounters whose dates or amounts contradict each other or lie after `last_day`, with all findings.

    A missing value contradicts nothing; equal dates and equal amounts are plausible.
    """
    late = F.greatest("admit_date", "discharge_date", "followup_date") > F.lit(last_day)
    findings = [
        ("discharge_before_admit", F.col("discharge_date") < F.col("admit_date")),
        ("followup_before_discharge", F.col("followup_date") < F.col("discharge_date")),
        ("future_date", late),
        ("insured_above_billed", F.col("health_insurance_amount") > F.col("billing_amount")),
    ]
    problems = F.array_compact(F.array(*[F.when(found, F.lit(code)) for code, found in findings]))
    return enc.select("patient_id", problems.alias("problems")).where(F.size("problems") > 0)
