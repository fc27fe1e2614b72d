"""Loading delivered files into the encounter store: full reload and incremental append.

Both check every file before anything is committed; the commit is one atomic step of the store,
so a failed or stopped load leaves the previous table in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.operators.spellings import canonical_spellings
from wardstat.plans.ingest import accepted_rows, decide_files, file_log, line_faults, typed_lines, unify_spellings
from wardstat.schema import ENCOUNTER_COLUMNS
from wardstat.sources.store import Commit, EncounterStore
from wardstat.sources.tables import new_run_dir


def publish_view(store: EncounterStore, database: str, name: str = "encounters") -> None:
    """Creates the database if missing and points a view `<database>.<name>` at the committed table."""
    spark = store.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    commit = store.latest()
    if commit is None or not commit.segments:
        return
    parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{s}`" for s in commit.segments)
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {parts}")


def load_encounter_files(
    store: EncounterStore, files: DataFrame, lines: DataFrame, database: str | None = None
) -> DataFrame:
    """Full reload: validate every file and replace the table with the lines of those that pass.

    Keys count as already loaded only when an earlier accepted file holds them. Text values that
    differ only in case get one spelling per column. Rejected files go to the quarantine log.
    """
    files = not_withdrawn(store, files)
    decided = decide_files(files, lines, None).cache()
    load_id = store.new_id()
    rows, dictionary = unify_spellings(accepted_rows(lines, decided))
    store.commit_load(
        load_id, rows, file_log(decided, load_id, True), file_log(decided, load_id, False), True, dictionary
    )
    dictionary.unpersist()
    decided.unpersist()
    if database:
        publish_view(store, database)
    return store.table()


def stored_dictionary(store: EncounterStore) -> DataFrame:
    """The store's spelling dictionary; built from the table once if the store has none."""
    d = store.dictionary()
    if d is not None:
        return d
    return canonical_spellings(store.table()).select("column_name", "folded", "spelling")


def not_withdrawn(store: EncounterStore, files: DataFrame) -> DataFrame:
    """The files without those that were recalled."""
    commit = store.latest()
    return files.where(~F.col("source_file").isin(commit.withdrawn)) if commit and commit.withdrawn else files


def pending_files(store: EncounterStore, files: DataFrame) -> DataFrame:
    """Delivered files the store has neither loaded nor quarantined yet, nor recalled."""
    done = store.loaded_files().select("source_file").unionByName(store.quarantined().select("source_file"))
    return not_withdrawn(store, files).join(done, "source_file", "left_anti")


def _append(store: EncounterStore, files: DataFrame, lines: DataFrame, onto: Commit | None = None) -> None:
    """Decides on `files` and commits the lines of those that pass after the rows of `onto`, by default the table."""
    # Lines of one delivery lie together, so the range of file names lets the scan skip most of the others.
    span = files.agg(F.min("source_file"), F.max("source_file")).first()
    sent = lines.where(F.col("source_file").between(*span)).join(F.broadcast(files.select("source_file")), "source_file", "left_semi")
    decided = decide_files(files, sent, store.table(onto)).cache()
    load_id = store.new_id()
    rows, dictionary = unify_spellings(accepted_rows(sent, decided), stored_dictionary(store))
    store.commit_load(
        load_id, rows, file_log(decided, load_id, True), file_log(decided, load_id, False), False, dictionary, onto
    )
    dictionary.unpersist()
    decided.unpersist()


def append_encounter_files(
    store: EncounterStore, files: DataFrame, lines: DataFrame, database: str | None = None
) -> DataFrame:
    """Incremental load: validate files not seen before and append the lines of those that pass.

    Keys count as already loaded when stored or held by an earlier accepted file. New text equal
    (ignoring case) to a stored value takes the stored spelling. A rerun skips every file the
    store has already decided, so no file is appended twice.
    """
    todo = pending_files(store, files).cache()
    if todo.isEmpty():
        todo.unpersist()
        return store.table()
    _append(store, todo, lines)
    todo.unpersist()
    if database:
        publish_view(store, database)
    return store.table()


def withdraw_delivered_files(
    store: EncounterStore, files: DataFrame, lines: DataFrame, withdrawn: list[str], database: str | None = None
) -> DataFrame:
    """Takes recalled files back out of the table, as if they had never arrived.

    Loads before the first one that took in a recalled file stay as they are. The other files of that load and of
    the later ones are decided anew together, in order of arrival, since a file may have been rejected only
    for keys that a recalled file held. One commit replaces the table once all of it is written, and it names the
    recalled files, so that later loads skip them. Recalling the same files again changes nothing.

    Raises an error if those loads' rows have since been merged or rewritten, as they can't be told apart then.
    """
    commit = store.latest()
    recalled = F.col("source_file").isin(list(withdrawn))
    held = {r.load_id for r in store.loaded_files().where(recalled).select("load_id").distinct().collect()}
    if not held:
        if commit and not set(withdrawn) <= set(commit.withdrawn):
            store.record_withdrawn(withdrawn)
        return store.table()
    loads = [path.rsplit("/", 1)[1] for path in commit.files]
    redo = loads[min(loads.index(x) for x in held):]
    segments = {store.folder("segments", x) for x in redo}
    if not segments <= set(commit.segments):
        raise ValueError("the rows of these files were rewritten after their load; reload the table without the files instead")
    before = Commit(
        commit.number,
        [s for s in commit.segments if s not in segments],
        commit.files[: -len(redo)],
        [q for q in commit.quarantine if q.rsplit("/", 1)[1] not in redo],
        commit.dictionary,
        sorted({*commit.withdrawn, *withdrawn}),
    )
    decided = store.loaded_files().select("source_file", "load_id").unionByName(store.quarantined().select("source_file", "load_id"))
    again = files.join(decided.where(F.col("load_id").isin(redo)), "source_file", "left_semi").where(~recalled)
    _append(store, again, lines, before)
    if database:
        publish_view(store, database)
    return store.table()


def newest_rows(sound: DataFrame) -> DataFrame:
    """Per patient the row of the latest file, and in `torn` the files that give the patient differing rows.

    Files in `torn` don't count for the row, which is null if no other file names the patient. Lines are shuffled once, by patient.
    """
    row = F.struct(*ENCOUNTER_COLUMNS)
    per_file = sound.repartition("patient_id").groupBy("patient_id", "source").agg(F.min(row).alias("row"), F.max(row).alias("other"))
    agree = F.col("row").eqNullSafe(F.col("other"))
    return per_file.groupBy("patient_id").agg(
        F.max_by("row", F.when(agree, F.col("source"))).alias("row"), F.collect_list(F.when(~agree, F.col("source"))).alias("torn")
    )


def merge_corrected_encounters(store: EncounterStore, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Merges delivered lines into the table: per patient the line of the latest file replaces the stored row.

    Lines with a bad date, number, text length or key are left out, and so are all lines of a patient for
    whom one file gives differing rows. They go to `left_out/<id>` of the store with their reasons. The
    stored table is replaced in one commit; merging the same files again changes nothing.
    """
    files = not_withdrawn(store, files)
    sent = lines.join(F.broadcast(files.select("source_file", "received_at")), "source_file")
    source = F.struct("received_at", "source_file").alias("source")
    parsed_dir = new_run_dir(store.spark, "parsed-lines")
    typed_lines(sent, source, line_faults().alias("reasons"), F.struct(*sent.columns).alias("line")).write.parquet(parsed_dir)
    parsed = store.spark.read.parquet(parsed_dir)

    sound = parsed.where(F.size("reasons") == 0)
    merged_dir = new_run_dir(store.spark, "merged-lines")
    newest_rows(sound).write.parquet(merged_dir)
    merged = store.spark.read.parquet(merged_dir)
    newest = merged.where("row is not null").select("patient_id", "row")

    # Few patients have differing rows: once their number is known, Spark finds their lines without a shuffle of all lines.
    torn = merged.select("patient_id", F.explode("torn").alias("source")).cache()
    torn.count()
    differing = sound.join(torn, ["patient_id", "source"], "left_semi").withColumn("reasons", F.array(F.lit("differing_rows")))
    left_out = parsed.where(F.size("reasons") > 0).unionByName(differing).select("line.*", "reasons")
    left_out.write.parquet(store.folder("left_out", store.new_id()))
    torn.unpersist()

    both = store.table().alias("old").join(newest.alias("new"), "patient_id", "full_outer")
    value = [F.when(F.col("new.row").isNotNull(), F.col(f"new.row.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in ENCOUNTER_COLUMNS[1:]]
    store.rewrite(both.select("patient_id", *value))
    return store.table()
