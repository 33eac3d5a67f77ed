"""The jobs on sources, vector codes and repeated passages against plain loops over small made-up tables."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from helpers import documents, words
from lotwise.llm import repeated_passages, source_divergence, vector_codes


def stored(df, folder, table):
    df.write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_documents(spark, tmp_path_factory):
    """Documents with NULLs, empty and repeated texts, shared passages and one source with a third of all rows."""
    draw = random.Random(5)
    vocabulary = words(1, 60).split() + ["Été", "ÉTÉ", "été", "MIXED", "mixed", "don't", "x2y"]
    passages = [" ".join(draw.choices(vocabulary, k=110)) for _ in range(4)]
    texts = []
    for _ in range(200):
        text = " ".join(draw.choices(vocabulary, k=draw.choice([0, 5, 80, 300])))
        if draw.random() < 0.4:
            passage = draw.choice(passages)
            text = f"{text} {passage[draw.randrange(40):]}{' '.join(draw.choices(vocabulary, k=60))}"
        texts.append(text)
    texts += [None, None, "", "a" * 1500, "ab" * 700, texts[3] + "!", *texts[:40], *[texts[7] + words(9, 90)] * 30]
    langs = [draw.choice(["en", "en", "fr", None, ""]) for _ in texts[:-1]] + ["lonely"]
    sources = [draw.choice(["hot", "hot", "a", "b", None, "é"]) for _ in texts]
    return stored(documents(spark, texts, lang=langs, source=sources), tmp_path_factory.mktemp("odd"), "documents")


def prices(counts, terms, size):
    return {t: 1 + 10**9 * (counts[t] + 5) // (size + 5 * len(terms)) for t in terms}


def test_source_divergence(spark, odd_documents):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for r in spark.read.parquet(f"{odd_documents}/documents.parquet").collect():
        lang, source = r["lang"] or "", r["source"] or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r["text"] or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
        counts[lang, source].update(found)
        docs[lang].update(set(found))
    expected = set()
    for lang in docs:
        terms = [t for t, n in docs[lang].items() if n >= 30]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        whole = Counter()
        for c in groups.values():
            whole.update(c)
        p = {s: prices(c, terms, sum(c[t] for t in terms)) for s, c in groups.items()}
        q = prices(whole, terms, sum(whole[t] for t in terms))
        for s, c in groups.items():
            apart = {o: sum(abs(p[s][t] - p[o][t]) for t in terms) for o in groups if o != s}
            marks = {t: p[s][t] - q[t] for t in terms if c[t] and p[s][t] > q[t]}
            for part, values, most in (("pair", apart, None), ("term", marks, 50)):
                ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:most]
                expected |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    rows = source_divergence.document_source_divergence(spark, odd_documents).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert any(r["part"] == "term" for r in rows)


def test_many_sources_are_multiplied_in_blocks(monkeypatch):
    import numpy as np

    draw = np.random.default_rng(1)
    counts = draw.integers(0, 9, (50, 12))
    sizes = counts.sum(axis=0).tolist()
    monkeypatch.setattr(source_divergence, "BLOCK_COLUMNS", 20)
    price = np.array([source_divergence._prices(c, n, 50) for c, n in zip(counts.T, sizes)])
    plain = np.abs(price[:, None] - price[None]).sum(axis=2)
    assert (source_divergence._block_distances(counts, sizes, 50) == plain).all()


def test_vector_codes(spark, tmp_path):
    draw = random.Random(3)
    rows = [(i, [draw.choice([-0.5, 0.0, draw.gauss(0, 1)]) for _ in range(16)], draw.choice([1, 2, None])) for i in range(90)]
    rows += [(100 + i, rows[4][1], 1) for i in range(40)]
    broken = [(-1, None, 1), (-2, [None] * 16, 1), (-3, [math.nan] * 16, 1), (-4, [math.inf] + [0.0] * 15, 2), (-5, [], 3)]
    table = spark.createDataFrame(rows + broken, "vec_id long, embedding array<double>, label int")
    folder = stored(table, tmp_path, "embeddings")

    vectors = [[math.floor(4096 * x) for x in v] for _, v, _ in rows]
    books = [[v[p:p + 2] for v in vectors[:16]] for p in range(0, 16, 2)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in vectors:
                members[nearest(v[2 * p:2 * p + 2], book)[1]].append(v[2 * p:2 * p + 2])
            for entry, parts in members.items():
                book[entry] = [sum(c) // len(parts) for c in zip(*parts)]
    sha = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    found = [[nearest(v[2 * p:2 * p + 2], b) for p, b in enumerate(books)] for v in vectors]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    expected = {(i, "".join(f"{e:02x}" for _, e in f), error, by_label[label], sha) for (i, _, label), f, error in zip(rows, found, errors)}
    got = vector_codes.embedding_codes(spark, folder).select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected


def test_vector_codes_of_large_numbers_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    huge = spark.createDataFrame([(1, [1e300] * 8, 1), (2, [-1e12] * 8, 1), (3, [0.0] * 8, None)], schema)
    assert [r["error"] for r in vector_codes.compressed(huge).collect()] == [0, 0, 0]
    assert vector_codes.compressed(spark.createDataFrame([(1, None, 1)], schema)).collect() == []


def test_subtries_give_the_same_distances(monkeypatch):
    import numpy as np

    parts = np.unique(np.random.default_rng(2).integers(0, 5, (300, 4)), axis=0)
    entries = np.random.default_rng(3).integers(0, 5, (16, 4))
    monkeypatch.setattr(vector_codes, "SUBTRIE", 7)
    found = np.concatenate(list(vector_codes._distances(parts, entries, 0, np.zeros(16, np.int64))))
    assert (found == ((parts[:, None] - entries) ** 2).sum(axis=2)).all()


@pytest.mark.parametrize("crowd", [2000, 3])
def test_repeated_passages(spark, odd_documents, monkeypatch, crowd):
    """Also with crowds split over tasks."""
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{odd_documents}/documents.parquet").collect()}
    uses = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    expected = set()
    for doc_id, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if uses[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        left = bytes(b for b, g in zip(text, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected.add((doc_id, len(text), len(text) - len(left), runs, hashlib.sha256(left).hexdigest()))
    rows = repeated_passages.document_passages(spark, odd_documents).collect()
    assert len(rows) == len(texts) and {tuple(r) for r in rows} == expected
    assert sum(0 < removed < size for _, size, removed, *_ in expected) > 20


def test_long_texts_are_looked_at_in_pieces(monkeypatch):
    monkeypatch.setattr(repeated_passages, "PIECE", 700)
    text = words(4, 700).encode()
    batch = pa.RecordBatch.from_pydict({"doc": pa.array([1, 2]), "text": pa.array([b"short", text])})
    stretches = [r for found in repeated_passages._stretches([batch]) for r in found.to_pylist()]
    assert [i for r in stretches for i in range(r["first"], r["last"] + 1)] == list(range(len(text) - 399))
    assert len(stretches) > 5 and {r["doc"] for r in stretches} == {2}


def test_jobs_on_empty_tables(spark):
    docs = documents(spark, [])
    assert repeated_passages.without_repeats(docs).collect() == []
    assert source_divergence.divergence(docs).collect() == []
