"""Score documents for toxicity by the compression distance of their windows to toxic and ordinary text.

Two zstandard dictionaries are built from labelled documents: one of ordinary text, and one that holds the
same text and also the words and word stems that stand out in toxic documents. Every text is cut into short
windows and each is compressed with both. Where the toxic dictionary saves more bytes, the window resembles
toxic text. How many windows of a document save how much, set against its length, is turned into a
probability by thresholds fitted to the labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.boosting import Trees, fit
from wardstat.llm.windows import blocks, utf8
from wardstat.sources.tables import new_run_dir

SAMPLE = 10_000
ACCEPT = 0.3
WINDOW = 64
ORDINARY_BYTES = 16_384
TOXIC_BYTES = 16_384
ORDINARY_WINDOWS = 20_000
#: Word starts of these lengths are weighed up, and whole words up to the last.
STARTS = range(4, 15)
#: How much more frequent a word start is in toxic documents, and the log-likelihood ratio it must reach.
RATIO, CERTAIN = 4.0, 25.0
#: The fewest bytes that the compressor takes from a dictionary at once.
MATCH = 6
SAVED = np.arange(-4, 12)
PARAMETERS = zstandard.ZstdCompressionParameters.from_level(
    12, format=zstandard.FORMAT_ZSTD1_MAGICLESS, strategy=zstandard.STRATEGY_LAZY2, min_match=MATCH, write_content_size=False, write_dict_id=False, write_checksum=False
)


def plain_words(text_col: str) -> Column:
    """The words of a text in lower case, letters only, each between single spaces."""
    text = F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{M}]+", " "), F.lit(" "))


def cut(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of windows of about WINDOW bytes that cover all texts and never split a word."""
    count = -(-np.diff(bounds) // WINDOW)
    text = np.repeat(np.arange(len(count)), count)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    spaces = np.append(np.flatnonzero(data == 32), len(data))
    start = np.minimum(spaces[np.searchsorted(spaces, bounds[text] + turn * WINDOW)], bounds[text + 1])
    start[turn == 0] = bounds[text[turn == 0]]
    end = np.append(start[1:], len(data))[: len(start)]
    full = end > start
    return text[full], start[full], end[full]


@dataclass
class Toxicity:
    ordinary: bytes
    toxic: bytes
    trees: Trees | None = None

    def __post_init__(self):
        self.compressors = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"compressors": None}

    def lengths(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        """The compressed length of each window with the ordinary and with the toxic dictionary."""
        if self.compressors is None:
            self.compressors = []
            for content in (self.ordinary, self.toxic):
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=PARAMETERS)
                self.compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=PARAMETERS))
        windows = zstandard.BufferWithSegments(data.tobytes(), np.column_stack([start, end - start]).astype("<u8").tobytes())
        return [np.array([len(x) for x in compressor.multi_compress_to_buffer(windows)], np.int64) for compressor in self.compressors]

    def statistics(self, texts: pa.Array) -> np.ndarray:
        """A row for each text: the share and the number of windows that save at least so many bytes."""
        data, bounds = utf8(texts)
        rows = [np.zeros((0, 2 * len(SAVED)))]
        for first, stop in blocks(np.diff(bounds), 1 << 20):
            own = bounds[first : stop + 1]
            part, own = data[own[0] : own[-1]], own - own[0]
            text, start, end = cut(part, own)
            with_ordinary, with_toxic = self.lengths(part, start, end) if len(text) else (np.zeros(0, np.int64),) * 2
            saved = np.clip(with_ordinary - with_toxic, SAVED[0], SAVED[-1]) - SAVED[0]
            windows = np.bincount(text * len(SAVED) + saved, minlength=(stop - first) * len(SAVED)).reshape(-1, len(SAVED))
            windows = windows[:, ::-1].cumsum(axis=1)
            rows.append(np.hstack([windows / np.maximum(windows[:, -1:], 1), np.log1p(windows)]))
        return np.concatenate(rows)

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.trees.score(self.statistics(texts))


def telling_starts(known: DataFrame) -> list[str]:
    """Word starts and whole words that toxic documents hold far more often than others, the surest first.
    One that nearly always goes on in the same way is replaced by the longer one, and one too short for the
    compressor to match comes with those that continue it.

    `known` has (toxic, words). A word counts once after each different word, so that copies of a document
    and passages that many documents share weigh no more than one.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.split()
                found.update(zip([toxic] * len(words), ["", *words], words))
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int32(), pa.string(), pa.string()))], names=["toxic", "before", "word"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: tuple[Counter, Counter] = Counter(), Counter()
            for toxic, word, times in zip(*(x.to_pylist() for x in batch.columns)):
                for n in STARTS:
                    if n <= len(word) + 1:
                        held[toxic][f"{word} "[:n]] += times
            starts = list(held[0].keys() | held[1].keys())
            yield pa.RecordBatch.from_arrays([pa.array(starts, pa.string()), *[pa.array([x[s] for s in starts], pa.int64()) for x in held]], names=["start", "others", "toxic"])

    path = new_run_dir(known.sparkSession, "toxicity")
    met = known.select("toxic", "words").mapInArrow(pairs, "toxic int, before string, word string").distinct()
    met.groupBy("toxic", "word").agg(F.count("*").alias("times")).write.parquet(path)
    words = known.sparkSession.read.parquet(path)
    sizes = dict(words.groupBy("toxic").agg(F.sum("times")).collect())
    if len(sizes) < 2:
        return []
    share = sizes[1] / (sizes[0] + sizes[1])
    both = F.col("toxic") + F.col("others")
    ratio = ((F.col("toxic") + 0.5) / (sizes[1] + 1)) / ((F.col("others") + 0.5) / (sizes[0] + 1))
    surprise = F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(F.col("others") > 0, F.col("others") * F.log(F.col("others") / (both * (1 - share)))).otherwise(0)
    counts = words.mapInArrow(count, "start string, others long, toxic long").groupBy("start").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic"))
    found = counts.filter((F.col("toxic") > 0) & (ratio >= RATIO)).withColumn("sure", 2 * surprise).filter(F.col("sure") >= CERTAIN)
    best = found.orderBy(F.desc("sure"), F.desc(F.length("start")), "start").limit(TOXIC_BYTES // 4).select("start", "toxic").collect()
    kept: list[str] = []
    for start, toxic in best:
        if not any(start.startswith(x) or x.startswith(start) for x in kept if len(x.encode()) >= MATCH - 1):
            kept.append(max((x for x, n in best if x.startswith(start) and n >= 0.8 * toxic), key=lambda x: (len(x), x)))
    return list(dict.fromkeys(kept))


def ordinary_content(known: DataFrame) -> bytes:
    """A zstandard dictionary of windows of ordinary documents, those with the least hashes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(0))
            raw = data.tobytes()
            _, start, end = cut(data, bounds)
            yield pa.RecordBatch.from_arrays([pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())], names=["window"])

    windows = known.filter("toxic = 0").select("words").mapInArrow(split, "window binary").distinct()
    chosen = [bytes(x.window) for x in windows.orderBy(F.xxhash64("window"), "window").limit(ORDINARY_WINDOWS).collect()]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, chosen, k=32, d=6, f=18, accel=1).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take what there is
        return b"".join(chosen)[-ORDINARY_BYTES:]


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE) -> Toxicity:
    """Fit dictionaries and thresholds on at most `sample` labelled documents, chosen by a hash of their ids.

    Labels that are null, or whose document is missing, are left out. The driver gets a few thousand word
    starts and windows, and some numbers for each sampled document. Without labels of both kinds every
    text scores 0.
    """
    chosen = (
        labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("labelled")).agg((F.max(label_col) > 0).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("labelled"), "labelled").limit(sample)
    )
    path = new_run_dir(docs.sparkSession, "toxicity")
    texts = docs.select(F.col(id_col).alias("labelled"), F.col(text_col).alias("words"))
    texts.join(chosen, "labelled").select("toxic", plain_words("words").alias("words")).write.parquet(path)
    known = docs.sparkSession.read.parquet(path)
    starts = telling_starts(known)
    ordinary = ordinary_content(known)
    toxic = "".join(f" {x}" for x in reversed(starts)).encode()[-TOXIC_BYTES:]
    model = Toxicity(ordinary or b" " * 8, toxic + (ordinary or b" " * 8))
    if not starts:
        return replace(model, trees=replace(fit(np.zeros((0, 0)), np.zeros(0)), base=-np.inf))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = model.statistics(batch.column(1))
            lists = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["toxic", "row"])

    rows = known.select("toxic", "words").mapInArrow(measure, "toxic int, row array<double>").toPandas()
    return replace(model, trees=fit(np.stack(rows["row"].to_numpy()), rows["toxic"].to_numpy(float), trees=60, depth=3))


def score(docs: DataFrame, model: Toxicity, text_col: str = "text", accept: float = ACCEPT) -> DataFrame:
    """The columns of `docs` with `score` (0 to 1, the likelihood of being toxic) and `predicted` (1 from
    `accept` on), which replace columns of these names. A null text scores as an empty one."""
    kept = docs.drop("score", "predicted")
    given = kept.withColumn("score", plain_words(text_col))
    schema = kept.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(batch.column(batch.num_columns - 1))
            columns = [*batch.columns[:-1], pa.array(scores), pa.array((scores >= accept).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return given.mapInArrow(run, schema)
