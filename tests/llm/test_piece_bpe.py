"""SentencePiece encoding against the library itself, on odd texts made up for the test."""

import hashlib
import os
import random

import numpy as np
import pytest

from testtrail.llm import piece_bpe

SIGNS = [
    "a", "b", "e", "th", "ing", " ", "  ", "   ", "\n", "\t", "▁", "é", "日", "本", "ﬁ", "İ", "😀", "\x00", "0", "12", "<0x41>", "</s>", "==", "//", "Σ", "не", "้",
]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_texts_are_those_of_the_library(model_file):
    rng, encoder = random.Random(1), piece_bpe.encoder(model_file)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 30))) for _ in range(4000)]
    for text in [*texts, "abcdefgh" * 3000, " " * 5000, "=" * 777, "x " * 500]:
        ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
        assert ids == encoder.library.encode(text, add_eos=True), text[:50]
        assert piece_bpe.text_of(ids, model_file) == encoder.library.decode(ids)


def test_decoding_of_any_ids(model_file):
    rng, library = random.Random(2), piece_bpe.encoder(model_file).library
    for _ in range(3000):
        ids = [rng.randrange(3, 259) if rng.random() < 0.5 else rng.randrange(32000) for _ in range(rng.randint(0, 12))]
        assert piece_bpe.text_of(ids, model_file) == library.decode(ids)


def test_little_memory_for_words_and_pairs_changes_nothing(model_file, monkeypatch):
    monkeypatch.setattr(piece_bpe, "KEPT_WORDS", 20)
    monkeypatch.setattr(piece_bpe, "KEPT_PAIRS", 20)
    rng, encoder = random.Random(3), piece_bpe.PieceEncoder(model_file)
    for _ in range(300):
        text = " ".join(f"w{rng.randint(0, 99)}ord" for _ in range(30))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.library.encode(text, add_eos=True)


def test_documents_with_nulls_repeats_and_further_columns(spark, model_file):
    rows = [(1, "Some text.\n  More", "x"), (1, "Some text.\n  More", "x"), (2, None, None), (3, "", "y"), (None, "no id", "z"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = piece_bpe.decode(piece_bpe.encode(docs, model_file), model_file).collect()
    library = piece_bpe.encoder(model_file).library
    want = []
    for key, text, _ in rows:
        ids = library.encode(text or "", add_eos=True)
        want.append((key or 0, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), text or ""))
    assert sorted((r.doc_id or 0, r.n_tokens, r.ids_sha256, r.text) for r in found) == sorted(want)
    assert piece_bpe.decode(piece_bpe.encode(docs.limit(0), model_file), model_file).count() == 0
