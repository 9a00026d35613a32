"""Corpus operators against plain versions of the same definition, on small rows made up for the test."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from testtrail.llm import (
    byte_bpe, fingerprints, html_text, line_dedup, near_dedup, ngram_scores, packing, quality_classifier, quality_rules, token_files, word_tokens,
)

SCHEMA = "doc_id long, text string, lang string, n_words string, id string, signature string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{x}" for x in rng.integers(0, 5000, n))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 120)
    words = base.split()
    near = " ".join(words[:60] + ["changed"] + words[61:])
    return [
        (1, base), (2, base), (3, near), (4, prose(2, 80)), (5, None), (6, ""), (7, "one two"), (8, "One TWO"), (9, " \t\n "),
        (10, "He " * 200), (11, prose(3, 30) + "\n" + prose(4, 70)), (12, prose(5, 9) + "\n" + prose(4, 70) + "\n" + prose(6, 8)),
        (13, "x" * 50_000), (14, prose(7, 20_000)), (15, "don't | stop ### 12\x0b3 É́ Σ日本 <|endoftext|>"), (None, base), (None, None), (4, prose(2, 80)),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "x", "y", "z") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def keyed(frame, *columns):
    return sorted((r.asDict()["doc_id"] if r.asDict()["doc_id"] is not None else -1, *(r[c] for c in columns)) for r in frame.collect())


def test_near_duplicates_are_the_components_of_confirmed_links(docs, none, rows):
    def shingles(text):
        w = [x.lower() for x in WORDS.findall(text or "")]
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())

    sets = {i: shingles(t) for i, t in rows if i is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = near_dedup.near_duplicates(docs).where("doc_id is not null")
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {i: (len(sets[i]), c, c == i) for i, c in component.items()}
    assert near_dedup.near_duplicates(docs).count() == len(rows)
    assert near_dedup.near_duplicates(none).count() == 0


def test_large_families_of_near_copies_lose_no_link(spark, monkeypatch):
    """Hundreds of copies whose likeness lies around the threshold, compared in many small cells."""
    monkeypatch.setattr(near_dedup, "CELL", 50)
    rng, texts = np.random.default_rng(11), []
    for family in range(2):
        words = prose(60 + family, 200).split()
        for n in range(250):
            own = list(words)
            for at in rng.integers(0, 200, 2 + n % 6):
                own[at] = f"own{family}x{n}x{at}"
            texts.append(" ".join(own))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == component
    assert 2 < len(set(component)) < 400


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "a long, b long")
    found = {r.id: r.component for r in near_dedup.connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100}


def test_later_repeats_of_long_passages_are_cut(docs, none, rows):
    left = {r.doc_id: r for r in line_dedup.without_repeats(docs.where("doc_id is not null")).collect()}
    texts = dict(rows)
    assert left[1].text == texts[1] and left[2].text == "" and left[2].removed_lines == 1
    assert left[11].text == texts[11]
    assert left[12].text == prose(5, 9) + "\n" + prose(6, 8)
    assert left[5].text is None and left[7].text == "one two" and left[4].text == texts[4]
    assert line_dedup.without_repeats(none).count() == 0


def test_runs_of_short_lines_are_cut_only_when_long_enough(spark):
    lines = [prose(i, 12) for i in range(20, 30)]
    texts = ["\n".join(lines[:6]), "\n".join([prose(50, 5), *lines[1:6], prose(51, 5)]), "\n".join([lines[0], lines[2], prose(52, 60)]), "\n".join(lines[6:8] * 12)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [r.text for r in line_dedup.without_repeats(frame).orderBy("doc_id").collect()]
    assert left[:3] == [texts[0], prose(50, 5) + "\n" + prose(51, 5), texts[2]]
    assert left[3].startswith("\n".join(lines[6:8] * 2)) and len(left[3].split("\n")) < 7


def test_repeated_passages_are_cut_to_their_last_word(spark):
    lines = [prose(i, 20) for i in range(70, 76)]
    texts = ["\n".join([*lines, prose(76, 30)]), "\n".join(lines[:4]), "\n".join([prose(77, 30), *lines[1:], prose(78, 30)])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [(r.text, r.removed_lines) for r in line_dedup.without_repeats(frame).orderBy("doc_id").collect()]
    assert left == [(texts[0], 0), ("", 4), (prose(77, 30) + "\n" + prose(78, 30), 5)]


def test_any_white_space_separates_the_words_of_a_passage(spark):
    words = prose(79, 60).split()
    texts = [" ".join(words), " \t" + "".join(w + " \t\x0b\f\r"[i % 5] * (1 + i % 2) for i, w in enumerate(words)), "\u00a0".join(words)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in line_dedup.without_repeats(frame).orderBy("doc_id").collect()] == [texts[0], "", texts[2]]


def test_passages_inside_lines_are_cut_word_by_word(spark):
    """Made-up texts that share runs of words, against a search over all windows."""
    rng, shared = np.random.default_rng(80), [prose(81 + i, n).split() for i, n in enumerate((49, 50, 51, 90, 200))]
    texts = [" ".join(["a"] * 130), " ".join(prose(90, 7).split() * 12)]
    for n in range(40):
        words = []
        for k in rng.integers(0, 5, 3):
            start = int(rng.integers(0, 12)) if k > 2 else 0
            words += [*prose(100 + 10 * n + len(words), int(rng.integers(0, 9))).split(), *shared[k][start:]]
        texts.append("".join(w + str(rng.choice([" ", " ", " ", "  ", "\n"])) for w in words))
    seen, want = {}, []
    for n, text in enumerate(texts):
        words, gone = text.split(), set()
        for i in range(len(words) - 49):
            doc, first = seen.setdefault(tuple(words[i : i + 50]), (n, i))
            if (doc, first) != (n, i):
                gone.update(range(max(i, first + 50) if doc == n else i, i + 50))
        lines = [k for k, line in enumerate(text.split("\n")) for _ in line.split()]
        want.append(([w for i, w in enumerate(words) if i not in gone], len({lines[i] for i in gone})))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    left = line_dedup.without_repeats(frame).orderBy("doc_id").collect()
    assert [(r.text.split(), r.removed_lines) for r in left] == want
    assert all(r.text == t for r, t in zip(left, texts) if not r.removed_lines)


def test_rule_counts(docs, none, rows):
    def counts(text):
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        covered = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 8)}
        return len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = quality_rules.with_quality_rules(docs)
    assert keyed(found, *names) == sorted((-1 if i is None else i, *counts(t)) for i, t in rows)
    assert not any(r.kept for r in found.where("doc_id in (5, 6, 7, 10)").collect())
    assert quality_rules.with_quality_rules(none).count() == 0


def test_classifier_on_held_out_texts(spark):
    good = [(i, prose(i, 60 + i % 50), 1) for i in range(300)]
    bad = [(300 + i, " | ".join(prose(i, 50).upper().split()), 0) for i in range(60)]
    frame = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality_classifier.fit(frame, frame)
    scored = quality_classifier.with_quality(frame, model).where(quality_classifier.held_out(F.col("doc_id"))).collect()
    assert sum((r.score >= 0.3) == (r.quality == 1) for r in scored) >= 0.98 * len(scored)
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_classifier.with_quality(odd, model).collect())


def library_ids(texts):
    library = word_tokens.encoder(word_tokens.default_tokenizer()).library
    return [x.ids for x in library.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]


def test_ids_of_odd_texts_are_those_of_the_library():
    """Made-up texts of letters with special lower forms, marks, digits and punctuation."""
    rng, signs = np.random.default_rng(5), ["İ", "I", "ı", "Σ", "ς", "ß", "ǅ", "ﬁ", "é", "é", "日", "ก็", "a", "B", "n't", "1", ".", ",", "!", "...", "'", " ", " ", "\n", "\t"]
    texts = ["ANKARA ÜNİVERSİTESİ, TÜRKİYE", "GAZİ. SON", *("".join(rng.choice(signs, rng.integers(1, 20))) for _ in range(5000))]
    found = word_tokens.PieceEncoder(word_tokens.default_tokenizer()).encode_all(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == library_ids(texts)


def test_words_are_learned_once_whatever_their_case_and_punctuation():
    """Made-up texts of all Latin-1 characters, with contractions and runs of marks."""
    rng, signs = np.random.default_rng(6), [*map(chr, range(1, 256)), *"aBcÉß.,;'" * 20, "'s", "'LL", " ", "\n", "<|endoftext|>"]
    texts = ["it's, It'store; ('s) a.,b é,È!", *("".join(rng.choice(signs, rng.integers(1, 30))) for _ in range(5000))]
    encoder = word_tokens.PieceEncoder(word_tokens.default_tokenizer())
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode_all(texts)] == library_ids(texts)
    encoder = word_tokens.PieceEncoder(word_tokens.default_tokenizer())
    encoder.encode("Élan, élan. ÉLAN! Word; word, WORD.")
    assert set(encoder.known) == {"", "élan", "word", *",.!;"}


def test_packing_cuts_each_document_into_powers_of_two(docs, none, rows):
    pieces = packing.pack(docs, word_tokens.default_tokenizer()).collect()
    assert all(p.length & (p.length - 1) == 0 and len(p.ids) == 4 * p.length for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for key, ids in zip((i for i, _ in rows), library_ids(t for _, t in rows)):
        if key not in (None, 4):
            own = sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start)
            assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*ids, packing.END_ID]
    assert packing.pack(none, word_tokens.default_tokenizer()).count() == 0


def test_sequences_are_read_back_by_length(spark, docs, scratch):
    packed = packing.pack(docs, word_tokens.default_tokenizer()).drop("sequence_id")
    packing.write_by_length(packed, f"{scratch}/sequences")
    want = Counter((r.length, bytes(r.ids)) for r in packed.collect())
    lengths = {int(x.split("=")[1]) for x in os.listdir(f"{scratch}/sequences") if x.startswith("length=")}
    assert lengths == {n for n, _ in want}
    found = Counter((n, bytes(r.ids)) for n in lengths for r in spark.read.parquet(f"{scratch}/sequences/length={n}").collect())
    assert found == want and all(len(ids) == 4 * n for n, ids in found)


def test_token_files_round_trip(spark, docs, none, rows, scratch):
    token_files.write_token_files(docs, f"{scratch}/some", word_tokens.default_tokenizer())
    found = sorted(token_files.read_token_files(spark, f"{scratch}/some").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    want = {i: ids for (i, _), ids in zip(rows, library_ids(t for _, t in rows))}
    assert all(np.frombuffer(r.ids, "<u4").tolist() == [*want[r.doc_id], token_files.END_ID] for r in found if r.doc_id is not None)
    token_files.write_token_files(none, f"{scratch}/none", word_tokens.default_tokenizer())
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_damaged_blocks_are_noticed():
    symbols, counts, blocks = token_files.encode_segment(np.random.default_rng(1).zipf(1.3, 9000).clip(max=40000).astype(np.uint32))
    broken = blocks[0][:-5] + bytes([blocks[0][-5] ^ 1]) + blocks[0][-4:]
    with pytest.raises(ValueError):
        token_files.decode_segment(symbols, counts, [broken])


def test_byte_bpe_is_that_of_the_library_and_decodes(docs, none, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = byte_bpe.decode(byte_bpe.encode(docs, path), path)
    ids = lambda t: byte_bpe._encoding(path).encode_ordinary(t or "")
    want = [(-1 if i is None else i, hashlib.sha256(",".join(map(str, ids(t))).encode()).hexdigest(), (t or "").encode()) for i, t in rows]
    assert keyed(found, "ids_sha256", "decoded") == sorted(want)
    text = "a's  b\n\n c é  \n日本 12  " * 40
    for chunk, overlap in ((20, 6), (64, 16)):
        assert [x for p in byte_bpe.pieces(text, chunk, overlap) for x in ids(p)] == ids(text)
    assert byte_bpe.encode(none, path).count() == 0


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>var x='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>Head &amp; line</h1><p>First  <b>bold</b>\n text<p>Second<br>line<div class=comments><p>Nice one</div></article>"
        "<aside>See <a href=/>this</a></aside><footer>&copy; us</footer>"
    )
    plain = "<div><a href=/>Home</a></div><div><a href=/>News</a></div><h1>Title here</h1><p>" + prose(1, 40) + "</p><p>" + prose(2, 50) + "</p><div><a>Next</a></div>"
    frame = spark.createDataFrame([(1, page), (2, plain), (3, None), (4, ""), (5, "<p"), (None, "<!-- x")], "page_id long, html string")
    found = {r.page_id: r.text for r in html_text.extract(frame).collect()}
    assert found == {1: "Head & line\nFirst bold text\nSecond line", 2: f"Title here\n{prose(1, 40)}\n{prose(2, 50)}", 3: "", 4: "", 5: found[5], None: ""}


@pytest.mark.parametrize("wrapper", ["<form action=/>{}</form>", "<div class='page has-sidebar'>{}</div>", "<div id=top class=with-search>{}</div>"])
def test_articles_inside_page_wide_wrappers(wrapper):
    tree = (0, 0.5, False, True)  # keeps what stands in an article
    body = "<nav><a href=/>Home</a></nav><main><h1>Title</h1><p>Text</p><form>Search <input></form></main><footer>us</footer>"
    assert html_text.main_text(wrapper.format(body), tree) == "Title\nText"


def test_pages_cut_off_inside_a_tag():
    page = "<p>Some text</p><div " + " ".join(f"data-{i}='{i}'" for i in range(2000))
    assert [b[0] for b in html_text.blocks(page)][0] == "Some text"


def test_pages_with_further_columns_and_none(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (1, "<p>a", "x")], "page_id long, html string, text string")
    assert html_text.extract(pages).columns == pages.columns and html_text.extract(pages).count() == 2
    assert html_text.extract(pages.limit(0)).count() == 0


def test_fingerprints(docs, none, rows):
    found = {r.doc_id: r for r in fingerprints.edit_likeness(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    texts = {i: t or "" for i, t in rows if i is not None}
    order = sorted(texts)
    for key, after in zip(order, order[1:] + order[:1]):
        text = texts[key]
        edited = text[: len(text) - len(text) // 4] + texts[after][: len(text) // 4]
        assert found[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[1].fingerprint == found[2].fingerprint != found[3].fingerprint and found[1].near_next == 1
    assert found[14].near_edited > 0.6 and found[14].near_next < 0.3
    assert fingerprints.edit_likeness(none).count() == 0 and fingerprints.edit_likeness(docs).count() == len(rows)
    a, b, both = (fingerprints.vectors([t]) for t in ("one line", "another line", "another line\none line"))
    assert fingerprints.likeness(fingerprints.combined(a, b), both)[0] == 1
    assert fingerprints.likeness(fingerprints.combined(both, b, -1), a)[0] == 1


def test_likeness_of_long_texts_of_one_word():
    whole, part = (fingerprints.vectors(["abc " * n]) for n in (40_000, 30_000))
    assert fingerprints.likeness(whole, part)[0] > 0.99


def test_bigram_scores(docs, none, rows):
    some = docs.where("doc_id is not null")
    learned = F.col("doc_id") % 3 != 0
    tokens = [(i, [x.lower() if x.isascii() else x for x in WORDS.findall(t or "")] + ["<end>"]) for i, t in rows if i is not None and i != 15]
    single, pairs = Counter(), Counter()
    for i, w in tokens:
        if i % 3:
            single.update(w)
            pairs.update(zip(["<end>", *w], w))
    n, types = sum(single.values()), len(single)
    alone = lambda w: (single[w] + 0.5) / (n + 0.5 * (types + 1))
    level = lambda c: ngram_scores.LEVELS[np.searchsorted(ngram_scores.LEVELS, c, side="right") - 1]
    after = lambda u, w: (level(pairs[u, w]) + ngram_scores.PRIOR * alone(w)) / (single[u] + ngram_scores.PRIOR)
    found = ngram_scores.score_texts(some.where("doc_id <> 15"), learned)
    want = sorted((i, len(w), sum(single[x] > 0 for x in w), n, sum(math.log10(alone(x)) for x in w), sum(math.log10(after(*x)) for x in zip(["<end>", *w], w))) for i, w in tokens)
    for got, expected in zip(keyed(found, "n_tokens", "n_known", "train_tokens", "base_score", "score"), want, strict=True):
        assert got == pytest.approx(expected, rel=1e-9)
    assert ngram_scores.score_texts(none, F.lit(True)).count() == 0


def test_counts_of_any_size_are_held_to_a_tenth():
    counts, successors = np.array([1, 127, 10**6, 3 * 10**7, 5 * 10**9, 10**15]), np.arange(6)
    trie = ngram_scores.Trie(successors.astype(np.uint64), counts, 1)
    held = ngram_scores.LEVELS[trie.find(np.zeros(6, dtype=np.int64), successors.astype(np.uint32))]
    trie.close()
    assert (held <= counts).all() and (held * 1.11 > counts).all()
