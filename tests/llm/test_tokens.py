"""Token counts, ids and packing against the tokenizer libraries, on made-up texts full of edge cases."""

import os
import random
import zlib

import numpy as np
import pytest

from wardstat.llm.packing import pack, pack_documents
from wardstat.llm.pieces import encode_pieces
from wardstat.llm.token_counts import Merges, count_tokens

BITS = ["'s", "'", "s", "re", "'RE", " ", "   ", "\n", "\t", "a", "The", "B1", "²", "é", "é", "!", "&&", "…", "　", "<|endoftext|>", "<|ENDOFTEXT|>", "日本", "😀", "|", "=="]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(9)
    rows = [(i, "".join(rng.choices(BITS, k=rng.randint(0, 40)))) for i in range(800)] + [(800, None), (801, "word " * 9000)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def test_counts(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path("byte_bpe_50k.json"))
    expected = {x.doc_id: (len((x.text or "").encode()), len(tokenizer.encode(x.text or "", add_special_tokens=False).ids)) for x in texts.collect()}
    assert {x.id: (x.n_bytes, x.n_tokens) for x in count_tokens(texts, path("byte_bpe_50k.json")).collect()} == expected


def test_transducer_counts_words_as_the_library_does(monkeypatch):
    from tokenizers import Tokenizer

    tokenizer, merges = Tokenizer.from_file(path("byte_bpe_50k.json")), Merges(path("byte_bpe_50k.json"))
    monkeypatch.setattr(merges, "GREATEST", 5000)
    rng = random.Random(3)
    words = ["".join(rng.choices(letters, k=rng.randint(1, 40))) for letters in ("aeinrst", "éßü日本", "=-_.!*", "a", "=") for _ in range(800)]
    assert [merges.count(x) for x in words] == [len(x.ids) for x in tokenizer.encode_batch(words, add_special_tokens=False)]


def test_pieces(texts):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    expected = {x.doc_id: model.encode(x.text or "") for x in texts.collect()}
    found = encode_pieces(texts, path("piece_bpe_32k.model")).collect()
    assert {x.doc_id: list(x.ids) for x in found} == expected
    assert all(x.restored for x in found)


def test_packed_pieces_hold_every_id_once(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    ids = {x.doc_id: np.array([*tokenizer.encode(x.text or "", add_special_tokens=False).ids, 1], "<u4") for x in texts.collect()}
    places, held = {}, {}
    for x in pack_documents(texts, path("word_bpe_49k.json")).collect():
        own = ids[x.doc_id]
        assert x.doc_tokens == len(own) and x.ids_crc32 == zlib.crc32(own[x.start : x.start + x.length].tobytes())
        places.setdefault(x.doc_id, []).append((x.start, x.length))
        held.setdefault((x.sequence_id, x.sequence_size), []).append((x.offset, x.length))
    assert places.keys() == ids.keys()
    for spans, size in [*((v, len(ids[k])) for k, v in places.items()), *((v, k[1]) for k, v in held.items())]:
        assert [a for a, _ in sorted(spans)] == [0, *np.cumsum([n for _, n in sorted(spans)])[:-1]]
        assert sum(n for _, n in spans) == size


def test_at_most_one_sequence_is_padded():
    for lengths in ([], [1], [2048, 5000, 3], list(range(1, 900))):
        sizes = pack(np.array(lengths, np.int64))[1]
        assert sum(x & (x - 1) > 0 for x in sizes.tolist()) <= 1 and max(sizes, default=0) <= 2048
