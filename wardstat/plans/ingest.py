"""Validating delivered CSV files and loading their lines into the encounter table.

Inputs are two tables: `csv_files` (one row per delivered file: source_file, received_at, header)
and `encounter_rows` (one row per data line, all fields text as read). A file is accepted or
rejected whole. Rules:

- header: its names (ignoring case, space equal to underscore) are exactly the eleven columns;
- bad_date: an admit or discharge date is not blank and no real yyyy-MM-dd or M/d/yyyy date;
- bad_number: billing, insurance or feedback is not blank and no decimal number, or an amount
  rounded half away from zero leaves 32-bit range;
- too_long: bed type over 20 characters, or diagnosis, test or doctor over 50;
- blank_key: a patient key is blank or no 64-bit integer;
- repeated_key: a key occurs twice in the file;
- known_key: a key is already stored, or is in an earlier accepted file.

Files are taken in received_at order, ties by source_file. Whether a file is accepted depends on
the earlier accepted files, which is resolved in rounds over the few keys that candidate files
share (see `decide_files`) instead of walking the files one by one.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.parsing import (
    amount_value,
    bad_date,
    bad_number,
    is_blank,
    key_value,
    normalized_header_name,
    parse_date,
    rating_value,
    too_long,
    unblank,
)
from wardstat.operators.spellings import apply_spellings, canonical_spellings
from wardstat.schema import DATE_LAYOUTS, ENCOUNTER_COLUMNS, TEXT_COLUMNS
from wardstat.sources.tables import new_run_dir, shared_dir

FIELDS = ENCOUNTER_COLUMNS
# Lines whose keys one task counts at a time.
KEYS_PER_TASK = 250_000
DATE_FIELDS = ["admit_date", "discharge_date", "followup_date"]
# Layouts a file may write its dates in, as (pattern, date format).
FILE_LAYOUTS = {"iso": DATE_LAYOUTS[0], "month_first": DATE_LAYOUTS[1], "day_first": (DATE_LAYOUTS[1][0], "d/M/yyyy")}


def read_encounter_csv(lines: DataFrame) -> DataFrame:
    """Delivered lines under the eleven column names, NULL tokens turned into nulls."""
    return lines.select("source_file", *[unblank(c).alias(c) for c in FIELDS])


def normalize_headers(files: DataFrame) -> DataFrame:
    """One row per file and header position, with the canonical column it maps to (or null)."""
    parts = files.select("source_file", F.posexplode(F.split("header", ",", -1)).alias("pos", "header_name"))
    norm = normalized_header_name("header_name")
    return parts.select(
        "source_file",
        (F.col("pos") + 1).cast("int").alias("field_position"),
        "header_name",
        F.when(norm.isin(FIELDS), norm).alias("column_name"),
    )


def header_status(files: DataFrame) -> DataFrame:
    """Per file, whether its header holds exactly the eleven columns."""
    cols = F.transform(F.split("header", ",", -1), lambda h: normalized_header_name(h))
    known = F.array(*[F.lit(c) for c in FIELDS])
    ok = (F.size(cols) == len(FIELDS)) & (F.size(F.array_distinct(cols)) == len(FIELDS)) & (
        F.size(F.array_except(cols, known)) == 0
    )
    return files.select("source_file", F.coalesce(ok, F.lit(False)).alias("header_ok"))


def parse_encounter_dates(lines: DataFrame) -> DataFrame:
    """The three dates of every line parsed; date_error flags a bad admit or discharge text."""
    return lines.select(
        "source_file",
        "patient_id",
        parse_date("admit_date").alias("admit_date"),
        parse_date("discharge_date").alias("discharge_date"),
        parse_date("followup_date").alias("followup_date"),
        (bad_date("admit_date") | bad_date("discharge_date")).alias("date_error"),
    )


def detect_date_layouts(lines: DataFrame) -> DataFrame:
    """Per file, which layout all its dates together speak for: ISO, month first or day first.

    One date such as 3/4/2024 fits two layouts; the other dates of its file settle it. A file whose dates
    speak for two layouts alike is 'ambiguous', one without any real date 'none'.
    """
    texts = F.explode(F.array(*[unblank(c) for c in DATE_FIELDS])).alias("text")
    counts = lines.select("source_file", texts).groupBy("source_file").agg(
        F.count("text").alias("dates"),
        *[F.count_if(F.col("text").rlike(pattern) & F.try_to_date("text", layout).isNotNull()).alias(name) for name, (pattern, layout) in FILE_LAYOUTS.items()],
    )
    names = list(FILE_LAYOUTS)
    most = F.greatest(*names)
    leading = F.filter(F.array(*[F.when(F.col(n) == most, F.lit(n)) for n in names]), lambda x: x.isNotNull())
    layout = F.when(most == 0, "none").when(F.size(leading) > 1, "ambiguous").otherwise(leading[0])
    return counts.select("source_file", "dates", *names, layout.alias("layout"))


def bad_date_values(lines: DataFrame) -> DataFrame:
    """Distinct unparseable date texts per date column, with their lines and files."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in DATE_FIELDS])
    )
    cells = lines.select("source_file", stacked.alias("_c")).select("source_file", "_c.column_name", "_c.raw_value")
    bad = cells.where(bad_date("raw_value"))
    per_file = bad.groupBy("column_name", "raw_value", "source_file").agg(F.count("*").alias("_n"))
    return per_file.groupBy("column_name", "raw_value").agg(
        F.sum("_n").cast("long").alias("lines"), F.count("*").cast("long").alias("files")
    )


def profile_encounter_rows(lines: DataFrame) -> DataFrame:
    """Per field, how many lines hold a value once NULL tokens count as missing."""
    agg = lines.agg(
        F.count("*").alias("_total"), *[F.count_if(~is_blank(c)).alias(c) for c in FIELDS]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in FIELDS)
    return agg.select(
        F.expr(f"stack({len(FIELDS)}, {pairs}) as (column_name, filled)"), F.col("_total").alias("total_lines")
    ).select("column_name", F.col("filled").cast("long"), F.col("total_lines").cast("long"))


def line_rules() -> dict[str, Column]:
    """The rules a line breaks by itself, by problem code."""
    return {
        "bad_date": bad_date("admit_date") | bad_date("discharge_date"),
        "bad_number": bad_number("billing_amount", True)
        | bad_number("health_insurance_amount", True)
        | bad_number("feedback", False),
        "too_long": too_long("bed_occupancy") | too_long("diagnosis") | too_long("test") | too_long("doctor"),
        "blank_key": key_value("patient_id").isNull(),
    }


def line_faults() -> Column:
    """Codes of all rules that a line breaks by itself."""
    return _codes(list(line_rules().items()))


def line_flags(lines: DataFrame) -> DataFrame:
    """Each line with its parsed key and one boolean per line-level rule."""
    rules = [broken.alias(f"_{code}") for code, broken in line_rules().items()]
    return lines.select("*", key_value("patient_id").alias("_key"), *rules)


def _codes(flags: list[tuple[str, Column]]) -> Column:
    return F.array_sort(F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in flags])))


def flag(c: str) -> Column:
    """A 0/1 flag column that may be null (no row joined) read as a boolean."""
    return F.coalesce(F.col(c), F.lit(0)) == 1


def _key_tasks(lines: DataFrame) -> int:
    """How many tasks to deal the keys of `lines` to. Keys pack so tightly that tasks cut by bytes would hold millions each."""
    return max(1, math.ceil(lines.count() / KEYS_PER_TASK))


def _file_keys(flagged: DataFrame, tasks: int) -> DataFrame:
    """Distinct (file, key) pairs with the number of lines each holds; one shuffle on both.

    Few lines of a file share a key, so they are dealt out before they are counted, not after.
    """
    keyed = flagged.where(F.col("_key").isNotNull()).select("source_file", "_key")
    return keyed.repartition(tasks, "source_file", "_key").groupBy("source_file", "_key").agg(F.count("*").alias("_n"))


def line_problems(lines: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every line breaking a type, length or key rule, with all its problem codes."""
    flagged = line_flags(lines)
    pairs = _file_keys(flagged, _key_tasks(lines))
    stored = encounters.select(F.col("patient_id").alias("_key")).distinct()
    keyed = pairs.join(stored.withColumn("_stored", F.lit(True)), "_key", "left").select(
        "source_file", "_key", (F.col("_n") > 1).alias("_repeated"), F.coalesce("_stored", F.lit(False)).alias("_stored")
    )
    joined = flagged.join(keyed, ["source_file", "_key"], "left")
    problems = _codes(
        [
            ("bad_date", F.col("_bad_date")),
            ("bad_number", F.col("_bad_number")),
            ("too_long", F.col("_too_long")),
            ("blank_key", F.col("_blank_key")),
            ("repeated_key", F.coalesce("_repeated", F.lit(False))),
            ("stored_key", F.coalesce("_stored", F.lit(False))),
        ]
    )
    return joined.select("source_file", "patient_id", problems.alias("problems")).where(F.size("problems") > 0)


def key_violations(lines: DataFrame, encounters: DataFrame) -> DataFrame:
    """Keys that block a load: repeated across all lines, already stored, or blank."""
    flagged, tasks = line_flags(lines), _key_tasks(lines)
    pairs = _file_keys(flagged, tasks).select("_key", "_n")
    per_key = pairs.repartition(tasks, "_key").groupBy("_key").agg(F.sum("_n").alias("lines"), F.count("*").alias("files"))
    repeated = per_key.where(F.col("lines") >= 2).select(
        F.col("_key").alias("patient_id"), F.lit("repeated").alias("kind"), "lines", "files"
    )
    stored_keys = encounters.select(F.col("patient_id").alias("_key"))
    stored = per_key.join(stored_keys, "_key", "left_semi").select(
        F.col("_key").alias("patient_id"), F.lit("stored").alias("kind"), "lines", "files"
    )
    blank_files = flagged.where(F.col("_blank_key")).groupBy("source_file").agg(F.count("*").alias("_n"))
    blank = (
        blank_files.agg(F.sum("_n").alias("lines"), F.count("*").alias("files"))
        .where(F.col("lines") > 0)
        .select(F.lit(None).cast("long").alias("patient_id"), F.lit("blank").alias("kind"), "lines", "files")
    )
    return repeated.unionByName(stored).unionByName(blank).select(
        "patient_id", "kind", F.col("lines").cast("long"), F.col("files").cast("long")
    )


def order_files(files: DataFrame) -> DataFrame:
    """Files with `_ord`, the struct (received_at, source_file) that orders them.

    Structs compare field by field, so `_ord` sorts files by arrival with ties broken by name,
    needs no global sort, and is the same value in every job that recomputes it.
    """
    return files.select(
        "source_file", "received_at", "header", F.struct("received_at", "source_file").alias("_ord")
    )


def _one_key_per_holders(contested: DataFrame) -> DataFrame:
    """`contested` without keys held by the same files as another key: they decide nothing further."""
    holders = contested.groupBy("_key").agg(
        F.bit_xor(F.xxhash64("_ord")).alias("_a"), F.bit_xor(F.xxhash64(F.lit("_ord"), "_ord")).alias("_b"), F.count("*").alias("_n")
    )
    return contested.join(holders.groupBy("_a", "_b", "_n").agg(F.min("_key").alias("_key")), "_key", "left_semi")


def _resolve_conflicts(contested: DataFrame) -> DataFrame:
    """Files rejected because an earlier accepted file holds one of their keys.

    `contested` holds (_key, _ord) for keys held by two or more candidate files. Each round
    accepts every file that is the earliest remaining holder of all its keys (these cannot
    conflict with each other) and rejects the remaining holders of their keys; the earliest
    remaining file always wins, so each round settles at least one file.

    Every round is one write to the shared folder, which the next round reads, so a round costs the same
    however many came before. A key's window holds one row per file with that key. Figures per file are
    aggregates with map-side combining, and only they are broadcast, so a file holding a large share of
    the keys never gathers them in one task.
    """
    spark = contested.sparkSession
    run = new_run_dir(spark, "file-conflicts")
    by_key = Window.partitionBy("_key")
    # Finding shared keys takes a shuffle of all keys, and the steps below read them many times: they are few, so they are stored.
    contested.select("_key", "_ord").write.parquet(f"{run}/shared")
    _one_key_per_holders(spark.read.parquet(f"{run}/shared")).select("_key", "_ord").write.parquet(f"{run}/deciding")
    undecided, rounds = spark.read.parquet(f"{run}/deciding"), []
    while not rounds or not undecided.isEmpty():
        first = undecided.withColumn("_first", F.min("_ord").over(by_key))
        wins = first.groupBy("_ord").agg(F.every(F.col("_first") == F.col("_ord")).alias("_wins"))
        against = first.join(F.broadcast(wins.withColumnRenamed("_ord", "_first")), "_first")
        verdict = against.groupBy("_ord").agg(
            F.every(F.col("_first") == F.col("_ord")).alias("_wins"),
            F.some((F.col("_first") != F.col("_ord")) & F.col("_wins")).alias("_loses"),
        )
        rounds.append(f"{run}/{len(rounds)}")
        undecided.join(F.broadcast(verdict), "_ord").write.parquet(rounds[-1])
        undecided = spark.read.parquet(rounds[-1]).where("not _wins and not _loses").select("_key", "_ord")
    return spark.read.parquet(*rounds).where("_loses").select("_ord").distinct()


def file_figures(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-file figures and the distinct (file, key) pairs, from one aggregate over the lines.

    Level one groups lines by (file, key): this makes the pairs distinct and counts repeats.
    Level two folds those partial rows per file. Blank keys form one null-key pair per file.
    """
    flagged = line_flags(lines)
    pairs = flagged.groupBy("source_file", "_key").agg(
        F.count("*").alias("_n"),
        F.max(F.col("_bad_date").cast("int")).alias("_bad_date"),
        F.max(F.col("_bad_number").cast("int")).alias("_bad_number"),
        F.max(F.col("_too_long").cast("int")).alias("_too_long"),
    )
    per_file = pairs.groupBy("source_file").agg(
        F.sum("_n").alias("lines"),
        F.max("_bad_date").alias("_bad_date"),
        F.max("_bad_number").alias("_bad_number"),
        F.max("_too_long").alias("_too_long"),
        F.max(F.when(F.col("_key").isNull(), 1)).alias("_blank_key"),
        F.max(F.when(F.col("_key").isNotNull() & (F.col("_n") > 1), 1)).alias("_repeated"),
    )
    keys = pairs.where(F.col("_key").isNotNull()).select("source_file", "_key")
    return per_file, keys, pairs


def _holding_stored_keys(keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Files with a key of `stored`. Both sides are merged, since a broadcast gathers all stored keys in the driver."""
    stored_keys = stored.select(F.col("patient_id").alias("_key"))
    return keys.join(stored_keys.hint("merge"), "_key", "left_semi").groupBy("source_file").agg(F.lit(1).alias("_stored"))


def decide_files(files: DataFrame, lines: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Accept or reject every delivered file, with all reasons that apply.

    `stored` is the existing encounter table (None for a full reload). Returns one row per file:
    source_file, received_at, _ord, lines, reasons (sorted codes) and accepted.
    """
    ordered = order_files(files)
    per_file, keys, pairs = file_figures(lines)
    pairs.persist(StorageLevel.MEMORY_AND_DISK)
    # Fills the cache: Spark then plans the joins below by the true size of the keys, and broadcasts files rather than keys.
    span = keys.agg(F.min("_key"), F.max("_key")).first()
    status = ordered.join(header_status(files), "source_file").join(per_file, "source_file", "left")
    if stored is not None:
        # The range of the delivered keys reaches the scan, which skips the row groups outside it.
        hit = _holding_stored_keys(keys, stored.where(F.col("patient_id").between(*span)))
        status = status.join(hit, "source_file", "left")
    else:
        status = status.withColumn("_stored", F.lit(None).cast("int"))
    intrinsic = [
        ("header", ~F.col("header_ok")),
        ("bad_date", flag("_bad_date")),
        ("bad_number", flag("_bad_number")),
        ("too_long", flag("_too_long")),
        ("blank_key", flag("_blank_key")),
        ("repeated_key", flag("_repeated")),
    ]
    candidate = ~F.array_contains(F.array(*[c for _, c in intrinsic], flag("_stored")), True)
    status = status.withColumn("_candidate", candidate).cache()

    candidates = status.where("_candidate").select("source_file", "_ord")
    holders = keys.join(F.broadcast(candidates), "source_file", "inner").select("_key", "_ord")
    contested = holders.withColumn("_c", F.count("*").over(Window.partitionBy("_key"))).where(F.col("_c") > 1)
    conflict = _resolve_conflicts(contested).withColumn("_conflict", F.lit(1))
    status = status.join(conflict, "_ord", "left").withColumn(
        "accepted", F.col("_candidate") & F.col("_conflict").isNull()
    )

    # known_key also names files an earlier accepted file blocks; only rejected files can have it.
    accepted_keys = holders.join(F.broadcast(status.where("accepted").select("_ord")), "_ord", "left_semi").select(
        "_key", F.col("_ord").alias("_acc_ord")
    )
    rejected_files = status.where(~F.col("accepted")).select("source_file", "_ord")
    rejected_keys = keys.join(F.broadcast(rejected_files), "source_file", "inner")
    earlier = (
        rejected_keys.join(accepted_keys, "_key")
        .where(F.col("_acc_ord") < F.col("_ord"))
        .groupBy("source_file")
        .agg(F.lit(1).alias("_earlier"))
    )
    status = status.join(earlier, "source_file", "left")
    known = flag("_stored") | flag("_earlier")
    reasons = _codes(intrinsic + [("known_key", known)])
    decided = status.select(
        "source_file",
        "received_at",
        "_ord",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        reasons.alias("reasons"),
        F.col("accepted"),
    )
    # One row per file: checkpoint it to the shared folder, then release the working caches.
    shared_dir(decided.sparkSession)
    decided = decided.checkpoint()
    status.unpersist()
    keys.unpersist()
    pairs.unpersist()
    return decided


def rejected_files_report(files: DataFrame, lines: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every file the incremental load rejects, with all its reasons and its line count."""
    d = decide_files(files, lines, encounters)
    return d.where(~F.col("accepted")).select("source_file", "received_at", "lines", "reasons")


def file_quality_report(files: DataFrame, lines: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per delivered file: lines, distinct keys, blank fields, junk follow-ups, acceptance."""
    blanks = sum((is_blank(c).cast("int") for c in FIELDS), F.lit(0))
    per_key = lines.groupBy("source_file", unblank("patient_id").alias("_k")).agg(
        F.count("*").alias("_n"),
        F.sum(blanks).alias("_blanks"),
        F.count_if(bad_date("followup_date")).alias("_bad_fu"),
    )
    per_file = per_key.groupBy("source_file").agg(
        F.sum("_n").alias("lines"),
        F.count("_k").alias("distinct_keys"),
        F.sum("_blanks").alias("blank_fields"),
        F.sum("_bad_fu").alias("bad_followup_dates"),
    )
    decided = decide_files(files, lines, encounters).select("source_file", "accepted")
    return (
        files.select("source_file", "received_at")
        .join(per_file, "source_file", "left")
        .join(decided, "source_file", "left")
        .select(
            "source_file",
            "received_at",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["lines", "distinct_keys", "blank_fields", "bad_followup_dates"]],
            F.coalesce("accepted", F.lit(False)).alias("accepted"),
        )
    )


def typed_lines(lines: DataFrame, *others: Column) -> DataFrame:
    """Lines converted to the stored types, then `others`: blanks null, unparseable follow-up dates null."""
    return lines.select(
        key_value("patient_id").alias("patient_id"),
        parse_date("admit_date").alias("admit_date"),
        parse_date("discharge_date").alias("discharge_date"),
        *[unblank(c).alias(c) for c in ["diagnosis", "bed_occupancy", "test", "doctor"]],
        parse_date("followup_date").alias("followup_date"),
        rating_value("feedback").alias("feedback"),
        amount_value("billing_amount").alias("billing_amount"),
        amount_value("health_insurance_amount").alias("health_insurance_amount"),
        *others,
    )


def unify_spellings(
    rows: DataFrame, reference: DataFrame | None = None, columns=TEXT_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Gives text values that differ only in case one spelling per column.

    `reference` is the stored table's dictionary (column_name, folded, spelling): a value it
    knows takes its spelling; other values take the smallest spelling among `rows`. Returns the
    rewritten rows and the dictionary to store with them (reference plus the new values).
    """
    found = canonical_spellings(rows, columns).select("column_name", "folded", "spelling")
    if reference is None:
        merged = found
    else:
        ref = reference.select("column_name", "folded", "spelling")
        merged = ref.unionByName(found.join(ref, ["column_name", "folded"], "left_anti"))
    merged = merged.cache()
    merged.count()  # once its size is known, Spark broadcasts a small dictionary instead of shuffling the rows by each column
    return apply_spellings(rows, merged, columns), merged


def accepted_rows(lines: DataFrame, decided: DataFrame) -> DataFrame:
    """Typed lines of the accepted files."""
    ok = decided.where("accepted").select("source_file")
    kept = lines.join(F.broadcast(ok), "source_file", "left_semi")
    return typed_lines(kept)


def file_log(decided: DataFrame, load_id: str, accepted: bool) -> DataFrame:
    rows = decided.where(F.col("accepted") == accepted)
    cols = ["source_file", "received_at", "lines"] + ([] if accepted else ["reasons"])
    return rows.select(*cols, F.lit(load_id).alias("load_id"))
