"""Monthly figures kept current after each file load without reading earlier rows again.

Next to the encounter store lies one small table of partial figures: a row per delivered file and admission month,
and one per month for the rows that were there before. Counts and sums add up, so any figure of any moment is a
sum of these rows. A refresh adds the rows of loads that have none yet, which makes it safe to repeat, also
after a stop between a load and its refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.exprs import month_key, net_amount
from wardstat.plans.ingest import typed_lines
from wardstat.plans.loading import append_encounter_files
from wardstat.sources.store import EncounterStore
from wardstat.sources.tables import materialize

FIGURES = ["admissions", "total_billing", "net_revenue"]
PARTIAL = "source_file string, received_at timestamp_ntz, month string, admissions long, total_billing long, net_revenue long, load_id string, turn int"


def _figures(rows: DataFrame, *keys: str) -> DataFrame:
    """Monthly counts and sums; sums skip nulls and are null without any value."""
    return rows.groupBy(*keys, month_key("admit_date").alias("month")).agg(
        F.count("*").alias("admissions"),
        F.sum(F.col("billing_amount").cast("long")).alias("total_billing"),
        F.sum(net_amount()).alias("net_revenue"),
    )


def _loads(store: EncounterStore) -> list[str]:
    """Ids of the committed loads, in the order of their commits."""
    commit = store.latest()
    return [path.rstrip("/").rsplit("/", 1)[1] for path in commit.files] if commit else []


def _folder(store: EncounterStore) -> str:
    """Where the partial figures lie; recalled files may be part of earlier ones, so a recall starts a new folder."""
    commit = store.latest()
    return f"{store.root}/figures/{len(commit.withdrawn) if commit else 0}"


def partial_figures(store: EncounterStore) -> DataFrame | None:
    """The stored partial figures, or None before the first refresh."""
    folder = _folder(store)
    path = store._Path(folder)
    return store.spark.read.schema(PARTIAL).parquet(f"{folder}/*") if store._fs.exists(path) else None


def refresh_figures(store: EncounterStore, lines: DataFrame) -> None:
    """Adds the partial figures of every load that has none yet, from the lines of its files alone.

    The first refresh counts the whole table instead, and takes the loads so far as part of it.
    """
    spark, loads, known = store.spark, _loads(store), partial_figures(store)
    if known is None:
        rows = _figures(store.table()).withColumns({"load_id": F.lit(None).cast("string"), "turn": F.lit(0)})
        seen = spark.createDataFrame([(x, 0) for x in loads], "load_id string, turn int")
        rows = rows.unionByName(seen, allowMissingColumns=True)
        for c, kind in (("source_file", "string"), ("received_at", "timestamp_ntz")):
            rows = rows.withColumn(c, F.lit(None).cast(kind))
        rows.write.parquet(f"{_folder(store)}/{store.new_id()}")
        return
    done = {x.load_id for x in known.select("load_id").distinct().collect()}
    for turn, load_id in enumerate(loads, 1):
        if load_id not in done:
            files = store.loaded_files().where(F.col("load_id") == load_id).select("source_file", "received_at")
            typed = typed_lines(lines.join(files, "source_file"), F.col("source_file"), F.col("received_at"))
            rows = _figures(typed, "source_file", "received_at").withColumns({"load_id": F.lit(load_id), "turn": F.lit(turn)})
            empty = spark.createDataFrame([(load_id, turn)], "load_id string, turn int")
            rows.unionByName(empty, allowMissingColumns=True).write.parquet(f"{_folder(store)}/{load_id}")


def monthly_figures(store: EncounterStore) -> DataFrame:
    """The current figures of every month, from the stored partial ones."""
    rows = partial_figures(store).where("admissions is not null")
    return rows.groupBy("month").agg(*[F.sum(c).alias(c) for c in FIGURES])


def monthly_revisions(store: EncounterStore) -> DataFrame:
    """What each loaded file changed: per file and month, the lines it added and the figures after it."""
    so_far = Window.partitionBy("month").orderBy("turn", F.col("received_at").asc_nulls_first(), "source_file").rowsBetween(Window.unboundedPreceding, 0)
    rows = partial_figures(store).where("admissions is not null")
    after = rows.select("source_file", "month", F.col("admissions").alias("added"), *[F.sum(c).over(so_far).alias(c) for c in FIGURES])
    return after.where("source_file is not null")


def refresh_reports_after_load(store: EncounterStore, files: DataFrame, lines: DataFrame, table: str | None = None) -> DataFrame:
    """Loads new files, brings the monthly figures up to date, and returns what each file revised.

    `table` names a catalog table to keep the current monthly figures in.
    """
    if partial_figures(store) is None:
        refresh_figures(store, lines)
    append_encounter_files(store, files, lines)
    refresh_figures(store, lines)
    if table:
        materialize(monthly_figures(store), table)
    return monthly_revisions(store)
