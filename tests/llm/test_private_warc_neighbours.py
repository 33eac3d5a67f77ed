import gzip
import random

import numpy as np
from pyspark.sql import functions as F

from helpers import documents
from lotwise.llm import neighbours, personal_data, warc
from lotwise.session import work_path

CARD = "4532015112830366"   # made up; passes the checksum


def plain(text):
    return [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.pattern_spans(text)]


def test_patterns():
    assert plain("mail a.b+c@x-y.co.uk. now") == [("email", "a.b+c@x-y.co.uk")]
    assert plain("a@b c@d.e f@@g.h") == [("email", "c@d.e")]
    assert plain("a@b.c@d.e") == [("email", "a@b.c")]
    assert plain("10.0.0.255 and 10.0.0.256 and 1.2.3.4.5") == [("ip", "10.0.0.255"), ("ip", "1.2.3.4")]
    assert plain(f"{CARD[:4]} {CARD[4:8]}-{CARD[8:12]} {CARD[12:]}, {CARD[:-1]}7")[0][0] == "card"
    assert plain(f"{CARD[:-1]}7") == []
    assert plain("call +49 (30) 123-4567 or +1 2") == [("phone", "+49 (30) 123-4567")]
    assert plain("1" * 100_000 + "a" * 100_000 + "@") == []


def test_random_field_finds_what_patterns_lose(spark):
    draw = random.Random(4)
    phone = lambda: f"+1 ({draw.randint(200, 999)}) 555-{draw.randint(1000, 9999)}"
    address = lambda: ".".join(str(draw.randint(1, 255)) for _ in range(4))
    # Made-up contact details among made-up words.
    texts = [f"write {make()} today, {draw.randint(1, 99999999)} times" for make in [phone, address, lambda: f"n{draw.randint(1, 99)}@mail.test", lambda: CARD] for _ in range(60)]
    lost = "reach +1 (234) 555-1234 10.20.30.40 soon"
    docs = documents(spark, texts + [lost, None, "", "no numbers here", lost]).withColumn("spans", F.lit("x"))
    weights = personal_data.learn(docs)
    rows = docs.select("doc_id", "text", personal_data.personal_data(F.col("text"), weights).alias("found")).collect()
    found = {r["doc_id"]: [(personal_data.KINDS[s["kind"]], r["text"][s["start"]:s["end"]], s["plain"]) for s in r["found"]] for r in rows}
    assert found[240] == found[244] == [("ip", "10.20.30.40", True), ("phone", "+1 (234) 555-1234", False)]
    assert found[241] == found[242] == found[243] == []
    assert all([s[:2] for s in found[k] if s[2]] == plain(texts[k]) for k in range(240))
    entity = "+1 (234) 555-1234 10.20.30.40"
    for before in (10, 1995, 3985, 3995, 8000):   # one stretch, however long, is read as a whole
        spans = personal_data.find_spans("-" * before + entity, weights)
        assert [(k, a - before, b - before, p) for k, a, b, p in spans] == [(1, 18, 29, True), (3, 0, 17, False)]
    assert sum(len(found[k]) for k in range(240)) == 240


def test_archives_round_trip(spark):
    big = "<p>ü</p>" * 300
    pages = [(1, "http://a/1", big), (2, "http://a/2 x", big), (3, None, "small\r\n\r\nbody"), (4, "u", None), (5, "u", "small"), (6, "u", "small"), (7, "u", big), (None, "u", "no id")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    folder = work_path(spark, "warc")
    index = warc.write_archives(warc.mark_revisits(table), folder)
    found = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        1: ("revisit", 7), 2: ("revisit", 7), **{k: ("response", None) for k in (3, 4, 5, 6, 7, None)}}
    assert found[7]["payload"].decode() == big and found[3]["payload"] == b"small\r\n\r\nbody" and found[4]["payload"] == b""
    assert found[1]["payload_bytes"] == len(big.encode()) and found[1]["digest"] == found[7]["digest"]
    some = warc.read_records(index.filter("page_id IN (3, 7)"), folder)
    assert {r["page_id"] for r in some.collect()} == {3, 7}
    record = index.filter("page_id = 5").first()
    path = folder.removeprefix("file:") + "/" + record["archive"]
    with open(path, "rb") as file:
        assert gzip.decompress(file.read()).count(b"WARC/1.1\r\n") == index.filter(F.col("archive") == record["archive"]).count()
    assert warc.write_archives(warc.mark_revisits(table.limit(0)), folder).count() == 0


def test_ranges_are_put_together():
    ranges = [("a", 0, 10), ("a", 10, 10), ("a", 20 + warc.MOST_SKIPPED + 1, 5), ("b", 0, 5)]
    assert [(name, len(r)) for name, r in warc.coalesced(ranges)] == [("a", 2), ("a", 1), ("b", 1)]


def test_neighbours_reach_the_recall_and_break_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 90)
    monkeypatch.setattr(neighbours, "LEAF", 40)
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(1500, 8)) * draw.uniform(0.5, 2, (1500, 1))
    vectors[900:1200] = vectors[900]   # many copies of one vector
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)]
    odd = [(2000, None, 0), (2001, [0.0] * 8, 0), (2002, [float("nan")] * 8, 0), (2003, [None] * 8, 0), (2004, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, leaf int")
    found = neighbours.neighbours(table, F.col("id") % 20 == 0, k=10).collect()
    best = {}
    for row in found:
        best.setdefault(row["query_id"], {})[row["rank"]] = (row["vec_id"], row["score"])
    assert set(best) == set(range(0, 1500, 20))
    hits = 0
    for query, ranks in best.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        truth = np.lexsort((np.arange(1500), -np.round(scores, 9)))[:10]
        hits += len({v for v, _ in ranks.values()} & set(truth.tolist()))
        assert sorted(ranks) == list(range(1, 11))
        order = [(-ranks[r][1], ranks[r][0]) for r in range(1, 11)]
        assert order == sorted(order)
    assert hits >= 0.9 * 10 * len(best)
    assert [best[900][r][0] for r in range(1, 11)] == list(range(901, 911)) or np.max(vectors @ vectors[900]) > vectors[900] @ vectors[900]


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5])], "vec_id long, embedding array<double>")
    assert [(r["query_id"], r["vec_id"]) for r in neighbours.neighbours(table, F.col("id") == 0).collect()] == [(0, 1)]
    assert neighbours.neighbours(table.limit(0), F.col("id") == 0).count() == 0
