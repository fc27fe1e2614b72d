"""A folder that holds the encounter table with atomic, exactly-once loads.

Layout under the store's root (any Hadoop file system: HDFS, S3A, local):

  segments/<id>/      Parquet data written by one load; never changed after it is committed
  files/<id>/         Parquet log of the delivered files that load accepted
  quarantine/<id>/    Parquet list of the files that load rejected, with reasons
  dictionary/<id>/    Parquet (column_name, folded, spelling): the spelling of each text value
  _commits/<n>.json   commit n: the segment, file-log and quarantine folders that make up the table

A load writes its folders first, then the next commit under a temporary name, and last renames it,
which fails if another writer made that commit first. Readers use the highest commit, so a load that stops before its commit
leaves the previous table in place, and a rerun redoes the whole load with no file lost or doubled.
A full reload commits a list holding only its own segment, which replaces the table atomically.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardstat.schema import ENCOUNTER_COLUMNS, ENCOUNTER_SCHEMA

FILE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
        T.StructField("load_id", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("load_id", T.StringType()),
    ]
)

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("folded", T.StringType()),
        T.StructField("spelling", T.StringType()),
    ]
)


@dataclass
class Commit:
    number: int
    segments: list[str] = field(default_factory=list)
    files: list[str] = field(default_factory=list)
    quarantine: list[str] = field(default_factory=list)
    dictionary: str | None = None
    #: Names of recalled files, which no load takes in.
    withdrawn: list[str] = field(default_factory=list)


class EncounterStore:
    """The encounter table kept as committed Parquet segments under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _commit_path(self, n: int):
        return self._Path(f"{self.root}/_commits/{n:010d}.json")

    def latest(self) -> Commit | None:
        d = self._Path(f"{self.root}/_commits")
        if not self._fs.exists(d):
            return None
        names = [s.getPath().getName() for s in self._fs.listStatus(d)]
        numbers = sorted(int(n.split(".")[0]) for n in names if n.endswith(".json"))
        if not numbers:
            return None
        stream = self._fs.open(self._commit_path(numbers[-1]))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            text = "\n".join(iter(reader.readLine, None))
        finally:
            stream.close()
        body = json.loads(text)
        return Commit(
            numbers[-1], body["segments"], body["files"], body["quarantine"], body.get("dictionary"), body.get("withdrawn", [])
        )

    def exists(self) -> bool:
        return self.latest() is not None

    def _write_commit(self, commit: Commit) -> None:
        final = self._commit_path(commit.number)
        draft = self._Path(f"{final.toString()}.{self.new_id()}.draft")
        out = self._fs.create(draft, False)
        try:
            body = {
                "segments": commit.segments,
                "files": commit.files,
                "quarantine": commit.quarantine,
                "dictionary": commit.dictionary,
                "withdrawn": commit.withdrawn,
            }
            out.write(bytearray(json.dumps(body).encode("utf-8")))
        finally:
            out.close()
        jvm, gateway = self.spark._jvm, self.spark.sparkContext._gateway
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        none = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        files.rename(self._fs.makeQualified(draft), self._fs.makeQualified(final), none)

    def new_id(self) -> str:
        return uuid.uuid4().hex

    def folder(self, kind: str, load_id: str) -> str:
        return f"{self.root}/{kind}/{load_id}"

    def initialize(self, base_segment: str | None = None) -> None:
        """Creates the store with an existing Parquet table as its first segment, or empty."""
        if self.exists():
            return
        segments = [base_segment] if base_segment else []
        self._write_commit(Commit(0, segments, [], []))

    def record_withdrawn(self, names: list[str]) -> None:
        """Commits the names of recalled files alone, for files whose lines the table does not hold."""
        c = self.latest() or Commit(-1)
        withdrawn = sorted({*c.withdrawn, *names})
        self._write_commit(Commit(c.number + 1, c.segments, c.files, c.quarantine, c.dictionary, withdrawn))

    def table(self, commit: Commit | None = None) -> DataFrame:
        """The committed encounter table, or what `commit` holds."""
        c = commit or self.latest()
        if c is None or not c.segments:
            return self.spark.createDataFrame([], ENCOUNTER_SCHEMA)
        return self.spark.read.schema(ENCOUNTER_SCHEMA).parquet(*c.segments).select(*ENCOUNTER_COLUMNS)

    def loaded_files(self) -> DataFrame:
        c = self.latest()
        if c is None or not c.files:
            return self.spark.createDataFrame([], FILE_LOG_SCHEMA)
        return self.spark.read.schema(FILE_LOG_SCHEMA).parquet(*c.files)

    def quarantined(self) -> DataFrame:
        c = self.latest()
        if c is None or not c.quarantine:
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(*c.quarantine)

    def dictionary(self) -> DataFrame | None:
        """The committed spelling dictionary, or None when the store has none yet."""
        c = self.latest()
        if c is None or c.dictionary is None:
            return None
        return self.spark.read.schema(DICTIONARY_SCHEMA).parquet(c.dictionary)

    def commit_load(
        self,
        load_id: str,
        rows: DataFrame,
        accepted: DataFrame,
        rejected: DataFrame,
        replace: bool,
        dictionary: DataFrame | None = None,
        onto: Commit | None = None,
    ) -> Commit:
        """Writes one load's rows, logs and spelling dictionary, then commits them.

        With `replace` the committed table becomes this load's rows alone (a full reload);
        otherwise the rows are appended to the table, or to what `onto` holds.
        """
        before = onto or self.latest() or Commit(-1)
        seg, flog, quar, dic = (self.folder(k, load_id) for k in ("segments", "files", "quarantine", "dictionary"))
        rows.select(*ENCOUNTER_COLUMNS).write.mode("errorifexists").parquet(seg)
        accepted.select(*FILE_LOG_SCHEMA.names).write.mode("errorifexists").parquet(flog)
        rejected.select(*QUARANTINE_SCHEMA.names).write.mode("errorifexists").parquet(quar)
        if dictionary is not None:
            dictionary.select(*DICTIONARY_SCHEMA.names).write.mode("errorifexists").parquet(dic)
        commit = Commit(
            before.number + 1,
            [seg] if replace else before.segments + [seg],
            [flog] if replace else before.files + [flog],
            [quar] if replace else before.quarantine + [quar],
            dic if dictionary is not None else (None if replace else before.dictionary),
            before.withdrawn,
        )
        self._write_commit(commit)
        return commit

    def rewrite(self, rows: DataFrame, dictionary: DataFrame | None = None) -> Commit:
        """Replaces the table's rows in one commit, keeping the file and quarantine logs."""
        before = self.latest() or Commit(-1)
        load_id = self.new_id()
        seg, dic = self.folder("segments", load_id), self.folder("dictionary", load_id)
        rows.select(*ENCOUNTER_COLUMNS).write.mode("errorifexists").parquet(seg)
        if dictionary is not None:
            dictionary.select(*DICTIONARY_SCHEMA.names).write.mode("errorifexists").parquet(dic)
        commit = Commit(
            before.number + 1, [seg], before.files, before.quarantine, dic if dictionary is not None else None, before.withdrawn
        )
        self._write_commit(commit)
        return commit
