"""Fingerprint texts by winnowing, and measure how fingerprints react to an edit.

Hashes of all 8-byte grams are taken; of each window of 16 of them the least is kept, the rightmost of
equals, with its place. Any stretch of at least 23 bytes that two texts share puts a hash into both
fingerprints, so that texts of a line or two can be compared as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.windows import BYTE_CODES, RollingHash, anchor_ranges, blocks, utf8

GRAM = 8
WINDOW = 16
SCHEMA = "{} long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def winnow(texts: pa.Array, gram: int = GRAM, window: int = WINDOW) -> list[tuple[np.ndarray, np.ndarray]]:
    """(hashes, places) of each text's fingerprint. A text shorter than a window keeps its least gram; one
    shorter than a gram, the hash of all of it; an empty one, nothing."""
    data, bounds = utf8(texts)
    out = []
    for start, stop in blocks(np.diff(bounds)):
        own = bounds[start : stop + 1] - bounds[start]
        rolling = RollingHash(BYTE_CODES[data[bounds[start] : bounds[stop]]])
        grams = rolling.all(gram)
        doc, anchors, _, _ = anchor_ranges(grams, own, window + gram - 1, gram)
        cuts = np.searchsorted(doc, np.arange(stop - start + 1))
        for i in range(stop - start):
            places = np.unique(anchors[cuts[i] : cuts[i + 1]])
            low, high = own[i], own[i + 1]
            if not len(places) and high - low >= gram:
                values = grams[low : high - gram + 1][::-1] >> np.uint64(32)
                places = np.array([high - gram - values.argmin()])
            if len(places):
                out.append((grams[places] >> np.uint64(32), places - low))
            elif high > low:
                out.append((rolling.at(np.array([low]), np.array([high])) >> np.uint64(32), np.zeros(1, np.int64)))
            else:
                out.append((np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of both fingerprints' different hashes that the other has too; 1 for two empty ones."""
    a, b = set(a.tolist()), set(b.tolist())
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0


def written(fingerprint: tuple[np.ndarray, np.ndarray]) -> str:
    """`hash@place` of each kept gram, in text order."""
    hashes = fingerprint[0].astype(">u4").tobytes().hex(" ", 4).split()
    return " ".join(map("@".join, zip(hashes, map(str, fingerprint[1].tolist()))))


def with_following(docs: DataFrame) -> DataFrame:
    """(id, text, lead) such that, within a partition and in order, each row with lead false is followed by
    the next document of all, and the last one by the first.

    Ids are cut into ranges of about equal size; the first document of each range is also sent to the
    range before it, marked as lead. Texts are shuffled once.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    part = F.size(F.filter(F.array(*[F.lit(x) for x in cuts]), lambda x: x <= F.col("id"))) if cuts else F.lit(0)
    placed = docs.withColumn("part", F.when(F.col("id").isNull(), 0).otherwise(part))
    heads = placed.groupBy("part").agg(F.min(F.struct(F.col("id").isNotNull().alias("known"), "id")).alias("head")).collect()
    heads = sorted((x["part"], x["head"]["id"]) for x in heads)
    goes = F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("lead")))
    before = dict(zip((head for _, head in heads), [part for part, _ in heads[-1:] + heads[:-1]]))
    known = {head: part for head, part in before.items() if head is not None}
    extra = F.try_element_at(F.map_from_arrays(F.lit([*known] or [0]), F.lit([*known.values()] or [0])), F.col("id"))
    if None in before:
        extra = F.when(F.col("id").isNull(), before[None]).otherwise(extra)
    elif not known:
        extra = F.lit(None).cast("int")
    both = F.when(extra.isNull(), goes).otherwise(F.concat(goes, F.array(F.struct(extra.alias("part"), F.lit(True).alias("lead")))))
    spread = placed.select("id", "text", F.explode(both).alias("to")).select("id", "text", "to.part", "to.lead")
    return spread.repartition(parts, "part").sortWithinPartitions("part", "lead", F.asc_nulls_first("id"), "text").drop("part")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited text, whose second half is another's beginning.

    The last floor(n_chars / 2) characters give way to as many of the next document's first (all, if it
    has fewer), in order of ids; after the last comes the first. Returns id_col, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next: the likeness of the fingerprint to the
    edited text's and to the next document's.

    Null texts are empty. Rows without an id come first, and rows of one id follow each other by text.
    """
    names = [x.split()[0] for x in SCHEMA.format(id_col).split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            held = rows.slice(len(rows) - 1).to_batches()[0] if len(rows) else held
            lead = rows.column(2).to_numpy()
            for start in range(0, len(rows) - 1, 500):
                part = rows.slice(start, min(501, len(rows) - start))
                texts = part.column(1).combine_chunks()
                texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
                words = texts.to_pylist()
                edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(words[:-1], words[1:])]
                prints, after = winnow(texts), winnow(pa.array(edited, pa.large_string()))
                out = [
                    (i, len(text), hashlib.sha256(new.encode()).hexdigest(), written(own), written(late), likeness(own[0], late[0]), likeness(own[0], following[0]))
                    for i, text, new, own, late, following, skip in zip(part.column(0).to_pylist(), words, edited, prints, after, prints[1:], lead[start:])
                    if not skip
                ]
                if out:
                    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), types)], names=names)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    return with_following(texts).mapInArrow(run, SCHEMA.format(f"`{id_col}`"))
