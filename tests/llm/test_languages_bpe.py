import os
import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from helpers import documents
from lotwise.llm import bpe, languages

ENGLISH = "the cat and the dog went with their friends to that house where they had the other things"
GERMAN = "der hund und die katze sind nicht in das haus gegangen weil sich die anderen mit ihnen treffen"


def mixed_up(text, seed):
    parts = text.split()
    random.Random(seed).shuffle(parts)
    return " ".join(parts)


def test_languages_of_unseen_and_odd_texts(spark):
    texts = [mixed_up(t, k) for k in range(10) for t in (ENGLISH, GERMAN)]
    docs = documents(spark, texts + ["ignored", None], lang=["en", "de"] * 10 + [None, "en"])
    profiles = languages.learn(docs)
    assert profiles.languages == ["de", "en"]
    odd = ["They went there with the others", "Die anderen sind nicht da", None, "", "123 ... !", "x" * 2_500_000, "привет"]
    rows = documents(spark, odd).withColumn("score", F.lit("taken")).withColumn("found", languages.language(F.col("text"), profiles))
    found = {r["doc_id"]: r["found"] for r in rows.collect()}
    assert [found[k]["lang"] for k in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(found[k]["score"] == 0 for k in (2, 3, 4, 6))
    assert all(0 <= f["score"] <= 1 for f in found.values())


def test_without_labelled_texts_every_language_is_unknown(spark):
    profiles = languages.learn(documents(spark, []))
    assert profiles.closest("some text") == ("und", 0.0)


def test_pieces_of_a_long_text_add_up(monkeypatch):
    text = "Ab cd, ef. " * 30
    whole = dict(zip(*(x.tolist() for x in languages.gram_counts(text))))
    monkeypatch.setattr(languages, "PIECE", 11 * 3)
    assert dict(zip(*(x.tolist() for x in languages.gram_counts(text)))) == whole


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_automaton_agrees_with_the_library(vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    codec = bpe.Codec(open(vocabulary, encoding="utf-8").read())
    draw = random.Random(3)
    letters = "aaaaabbthe  \n\t'sßéñ你好🙂१२՘\x1c\x85　-0<|>12e"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(2000)]
    for text in [*texts, "", "<|endoftext|> and <|endoftext|>", "a" * 5000, " " * 5000, "don't they'll 1234567"]:
        ids = list(struct.unpack(f"<{len(codec.encode(text)) // 4}I", codec.encode(text)))
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_tokens_of_a_table(spark, vocabulary):
    tokenizer = bpe.Tokenizer(spark, vocabulary)
    docs = documents(spark, ["Hello world", None, "", "Hello world"]).withColumn("ids", F.lit(1))
    coded = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("coded"))
    rows = coded.select("doc_id", "coded", tokenizer.decode(F.col("coded")).alias("back")).orderBy("doc_id").collect()
    assert [r["back"] for r in rows] == ["Hello world", "", "", "Hello world"]
    assert [len(r["coded"]) for r in rows] == [8, 0, 0, 8]
    assert documents(spark, []).select(tokenizer.encode(F.col("text"))).count() == 0


def test_ids_are_handed_over_a_few_texts_at_a_time(spark, vocabulary):
    texts = pa.array(["Hello world", None] * bpe.PIECE)
    encode = bpe.Tokenizer(spark, vocabulary)._encode.func
    sizes = [len(ids) for ids in encode(iter([texts, texts.slice(0, 0), texts.slice(0, 3)]))]
    assert sizes == [bpe.PIECE, bpe.PIECE, 0, 3]


def test_two_merges_into_one_token_are_refused():
    vocab = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    with pytest.raises(ValueError):
        bpe.Automaton(vocab, ["a b", "b c", "ab c", "a bc"])
