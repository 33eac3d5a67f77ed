from pyspark.sql import functions as F

import corpus_pipeline
from helpers import documents, words


def test_stages_hand_on_what_they_keep(spark, tmp_path):
    texts = [f"the words of text {k} are {words(k, 60)}" for k in range(30)]
    texts += [texts[0], texts[1].replace("words", "word", 1), None, "", "12345", texts[0]]
    docs = documents(spark, texts, source=["a", "b", None] * 12)
    (tmp_path / "t").mkdir()
    docs.write.parquet(str(tmp_path / "t" / "documents.parquet"))
    ids = {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert ids == {k for k in range(36) if k not in (32, 33, 34)}
    result = corpus_pipeline.run(spark, str(tmp_path / "t"))
    assert result.columns == ["doc_id", "source", "n_tokens", "ids"]
    assert result.agg(F.countDistinct("doc_id")).first()[0] <= 30
    assert result.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_an_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
