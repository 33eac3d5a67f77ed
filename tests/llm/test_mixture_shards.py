from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import documents, words
from lotwise.llm import mixture, shards
from lotwise.llm.tables import kept


def test_targets_stop_at_three_times_and_share_the_excess():
    assert mixture.targets({0: 100, 1: 100}, {0: 1, 1: 3}, 200) == {0: 50, 1: 150}
    assert mixture.targets({0: 10, 1: 190}, {0: 9, 1: 1}, 200) == {0: 30, 1: 170}
    assert mixture.targets({0: 0, 1: 50}, {0: 9, 1: 1}, 50) == {0: 0, 1: 50}
    assert mixture.targets({}, {}, 0) == {}


def test_sources_come_near_their_targets(spark):
    texts = [words(k, 20 + k % 90) for k in range(600)] + [None, "", words(3, 5000)]
    sources = [("a", "b", None)[k % 3] for k in range(603)]
    docs = documents(spark, texts, source=sources).select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"), F.lit(1).alias("target"))
    mix = mixture.Mixture(kept(docs, "sizes"), (5.0, 2.0, 1.0), block_words=16)
    sizes = {r["doc_id"]: r["size"] for r in docs.collect()}
    taken = {r["doc_id"]: r["taken"] for r in mix.taken().collect()}
    goals = {r["source"]: r["target"] for r in mix.sources.collect()}
    totals = defaultdict(int)
    for doc, count in taken.items():
        assert count <= 3 * sizes[doc]
        totals[sources[doc]] += count
    assert all(abs(totals[s] - goals[s]) <= 0.5 for s in goals)
    assert sum(r["words"] for r in mix.mixed().collect()) == sum(taken.values())
    again = mixture.Mixture(docs.repartition(7), (5.0, 2.0, 1.0), block_words=16)
    assert {r["doc_id"]: r["taken"] for r in again.taken().collect()} == taken


def test_every_small_source_meets_its_target(spark, tmp_path):
    texts, sources = [], []
    for k in range(150):   # made-up sources of 5 to 60 words in one to three documents, beside three large ones
        for part in range(k % 3 + 1):
            texts.append(words(k + part, (5 + k * 55 // 149) // (k % 3 + 1) or 1))
            sources.append(f"small {k:03}")
    for k in range(300):
        texts.append(words(k, 150))
        sources.append(("large a", "large b", None)[k % 3])
    texts += [None, "", texts[0], texts[0]]
    sources += ["large a", "silent", "large a", None]
    documents(spark, texts, source=sources).withColumn("taken", F.lit("x")).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in mixture.document_mixture(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)

    size = [len((t or "").split()) for t in texts]
    of_source = defaultdict(int)
    for s, n in zip(sources, size):
        of_source[s] += n
    names = sorted(of_source, key=lambda s: (s is None, s or ""))
    goals, open_, rest = {}, set(names), sum(size)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    while open_:   # shares by weight, until none is above three times its size
        unit = rest / sum(weight[s] for s in open_)
        above = {s for s in open_ if weight[s] * unit > 3 * of_source[s]}
        goals |= {s: 3 * of_source[s] if above else weight[s] * unit for s in above or open_}
        rest -= sum(goals[s] for s in above)
        open_ = open_ - above if above else set()
    taken = defaultdict(int)
    for k, row in found.items():
        assert (row["size"], row["source_size"]) == (size[k], of_source[sources[k]])
        assert row["target"] == pytest.approx(goals[sources[k]])
        assert 0 <= row["taken"] <= 3 * size[k]
        taken[sources[k]] += row["taken"]
    assert all(abs(taken[s] - goals[s]) <= 0.5 + 1e-6 for s in names)


def test_mixing_nothing(spark):
    empty = documents(spark, []).select("doc_id", "source", F.lit(0).cast("long").alias("size"))
    assert mixture.Mixture(empty, (1.0,)).taken().count() == 0
    silent = documents(spark, [None, " \n"]).select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    assert mixture.Mixture(silent, (1.0,)).taken().count() == 0


def test_best_fit_takes_the_tightest_shard():
    assert shards.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert shards.best_fit_decreasing([15, 5], 10) == [0, 1]
    assert shards.best_fit_decreasing([], 10) == []
    import random

    draw = random.Random(2)
    sizes = [draw.randint(1, 60) for _ in range(3000)]
    free, plain = [], []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):   # the same by looking at every shard
        fits = [(room, k) for k, room in enumerate(free) if room >= sizes[i]]
        k = min(fits)[1] if fits else len(free)
        if not fits:
            free.append(100)
        free[k] -= sizes[i]
        plain.append((i, k))
    assert shards.best_fit_decreasing(sizes, 100) == [k for _, k in sorted(plain)]


def test_groups_stay_whole_and_shards_are_even(spark):
    rows = [(k, f"g{k % 400}", 10 + k % 7) for k in range(4000)] + [(k, "hot", 10) for k in range(4000, 5000)]
    table = spark.createDataFrame(rows, "doc_id long, g string, size long").withColumn("shard", F.lit("old")).withColumn("row", F.lit(0))
    packed = kept(shards.pack(table, "g", "size", shards=8), "packed")
    found = shards.numbered_within(packed, "shard", [F.col("doc_id")], "slot").collect()
    assert len(found) == 5000 and len({(r["g"], r["shard"]) for r in found}) == 401
    bytes_in, slots = Counter(), defaultdict(set)
    for row in found:
        bytes_in[row["shard"]] += row["size"]
        slots[row["shard"]].add(row["slot"])
    hot = next(r["shard"] for r in found if r["g"] == "hot")
    rest = [n for shard, n in bytes_in.items() if shard != hot]
    assert len(bytes_in) == 8 and max(rest) <= 1.05 * min(rest)
    assert all(s == set(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("count", [0, 1])
def test_packing_hardly_anything(spark, count):
    table = spark.createDataFrame([(k, "g", 5) for k in range(count)], "doc_id long, g string, size long")
    assert [r["shard"] for r in shards.pack(table, "g", "size", shards=3).collect()] == [0] * count
    assert [r["shard"] for r in shards.pack(table, "g", "size", capacity=2).collect()] == [0] * count
