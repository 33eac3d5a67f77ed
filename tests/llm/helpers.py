"""Small tables that the tests make up."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **columns):
    """A table of documents with ids from 0; `columns` give lists for lang or source."""
    langs = columns.get("lang") or ["en"] * len(texts)
    sources = columns.get("source") or ["a"] * len(texts)
    rows = [(i, t, lang, s, len(t or "")) for i, (t, lang, s) in enumerate(zip(texts, langs, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed: int, count: int) -> str:
    """Made-up words, the same for the same seed."""
    import random

    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 7))) for _ in range(count))
