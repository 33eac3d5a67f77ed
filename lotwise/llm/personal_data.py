"""Personal data in text, by patterns and a semi-Markov conditional random field.

Patterns find plain e-mail addresses, IP addresses, card and phone numbers.
They read greedily, so an entity that touches other digits is lost: a phone
number followed by an address looks like one number that is too long.  The
random field reads such stretches again.  It scores whole candidate segments,
and a dynamic program over their tokens chooses the boundaries and kinds of all
entities of a stretch together.  Its spans are added where no pattern matched.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.tables import read
from lotwise.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: Tokens in an entity, at most.
MOST_TOKENS = 24
#: Documents with a stretch to learn from that training reads, at most about.
SAMPLE = 2000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[0-9][0-9().+ -]{5,}+")
_TOKEN = re.compile(r"[0-9]+|[^\W0-9_]+|.", re.S)


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_address(text: str) -> bool:
    """Whether all dotted parts are at most 255."""
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of what the patterns find, by kind and start."""
    found = []
    free, after = 0, 0
    at = text.find("@")
    while at >= 0:   # from each @ outwards, so that long words cost no more than others
        before = text[max(free, after):at]
        start = at - len(before) + len(before.rstrip(_LOCAL))
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append((0, start, free))
        after = at + 1
        at = text.find("@", max(after, free))
    found += [(1, *m.span()) for m in _IP.finditer(text) if is_address(m[0])]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def stretches(text: str) -> list[tuple[int, int]]:
    """Where entities may be: around an @ and where seven or more digits follow each other."""
    found = []
    for m in _NUMBERS.finditer(text):
        if len(_digits(m[0])) >= 7:
            start = m.start()
            while start and text[start - 1] in "(+":
                start -= 1
            found.append((start, m.end()))
    at = text.find("@")
    while at >= 0:   # one word, within what an address can be long
        before, after = text[max(0, at - 64):at], text[at + 1:at + 256]
        start = at - len(before.split()[-1]) if before and not before[-1].isspace() else at
        end = at + 1 + (len(after.split()[0]) if after and not after[0].isspace() else 0)
        found.append((start, end))
        at = text.find("@", end)
    return found


FEATURES = (
    "bias", "at sign", "domain", "spaces", "plus", "inner plus", "parentheses", "unpaired", "dots: 3", "dots: other", "bytes",
    "dashes", "digits: 0-6", "digits: 7-8", "digits: 9-12", "digits: 13-15", "digits: 16", "digits: 17-19", "digits: 20+",
    "checksum", "groups: 1", "groups: 2-3", "groups: 4", "groups: 5+", "even groups", "letters", "cut digits", "cut word",
)


def features(text: str, start: int, end: int) -> np.ndarray:
    """What a whole segment looks like, as 0 or 1 for each of FEATURES."""
    return _features(text[start:end], text[start - 1:start], text[end:end + 1])


@lru_cache(maxsize=50_000)
def _features(segment: str, before: str, after: str) -> np.ndarray:
    digits = _digits(segment)
    groups = re.findall(r"[0-9]+", segment)
    dots, n = segment.count("."), len(digits)
    return np.array([
        1, "@" in segment, bool(re.fullmatch(r"[^\s@]+@[\w-]+(\.[\w-]+)+", segment)), " " in segment, segment[0] == "+",
        "+" in segment[1:], "(" in segment, segment.count("(") != segment.count(")"), dots == 3, dots not in (0, 3),
        dots == 3 and bool(re.fullmatch(r"[0-9]+(\.[0-9]+){3}", segment)) and is_address(segment), "-" in segment,
        n < 7, 7 <= n < 9, 9 <= n < 13, 13 <= n < 16, n == 16, 17 <= n < 20, n >= 20, 13 <= n < 20 and luhn(digits),
        len(groups) == 1, len(groups) in (2, 3), len(groups) == 4, len(groups) > 4, len(set(map(len, groups))) == 1,
        any(c.isalpha() for c in segment),
        before.isdigit() and segment[0].isdigit() or after.isdigit() and segment[-1].isdigit(),
        (before + segment[0]).isalnum() and len(before) == 1 or (segment[-1] + after).isalnum() and len(after) == 1,
    ], np.float64)


def segments(text: str, tokens: list[tuple[int, int]]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first token, token after the last, features) of the candidate segments, by first token."""
    has_at = bool(tokens) and "@" in text[tokens[0][0]:tokens[-1][1]]
    for i, (a, b) in enumerate(tokens):
        if text[a] not in "+(" and not text[a:b].isalnum():
            continue
        dots = 0
        for j in range(i, min(len(tokens), i + MOST_TOKENS)):
            stop = tokens[j][1]
            dots += text[stop - 1] == "."
            if dots > 3 and not has_at:   # no number has more
                break
            if text[stop - 1].isalnum() and (stop - a >= 7):
                yield i, j + 1, features(text, a, stop)


class Lattice:
    """The candidate segments of one stretch, by the token at which they end."""

    def __init__(self, text: str, start: int, end: int):
        tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
        self.arcs: list[list[tuple[int, np.ndarray]]] = [[] for _ in range(len(tokens) + 1)]
        for i, j, seen in segments(text, tokens):
            self.arcs[j].append((i, seen))


def best(text: str, start: int, end: int, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best entities (kind, start, end) of a stretch of any length; a token outside scores 0.

    Segments are scored as they come up and not kept.
    """
    tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
    score, entering = [0.0] * (len(tokens) + 1), [-np.inf] * (len(tokens) + 1)
    back: list[tuple[int, int] | None] = [None] * (len(tokens) + 1)
    done = 0

    def settle(stop: int) -> None:
        """Decide for all places up to `stop` whether an entity ends there."""
        nonlocal done
        while done < stop:
            done += 1
            score[done] = max(score[done - 1], entering[done])
            if entering[done] <= score[done - 1]:
                back[done] = None

    for i, j, seen in segments(text, tokens):
        settle(i)
        kinds = weights @ seen
        kind = int(kinds.argmax())
        if score[i] + kinds[kind] > entering[j]:
            entering[j], back[j] = score[i] + kinds[kind], (i, kind)
    settle(len(tokens))
    spans, j = [], len(tokens)
    while j > 0:
        if back[j] is None:
            j -= 1
        else:
            i, kind = back[j]
            spans.append((kind, tokens[i][0], tokens[j - 1][1]))
            j = i
    return spans[::-1]


def expected(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """Expected features of each kind under the random field (forward-backward)."""
    n = len(lattice.arcs)
    forward, backward = np.full(n, -np.inf), np.full(n, -np.inf)
    forward[0] = backward[-1] = 0
    scores = [[(i, seen, weights @ seen) for i, seen in arcs] for arcs in lattice.arcs]
    for j in range(1, n):
        forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[i] + s for i, _, kinds in scores[j] for s in kinds)])
    for j in range(n - 1, 0, -1):
        backward[j - 1] = np.logaddexp(backward[j - 1], backward[j])
        for i, _, kinds in scores[j]:
            backward[i] = np.logaddexp(backward[i], backward[j] + np.logaddexp.reduce(kinds))
    total = np.zeros_like(weights)
    for j in range(1, n):
        for i, seen, kinds in scores[j]:
            total += np.exp(forward[i] + kinds + backward[j] - forward[-1])[:, None] * seen
    return total


def train(examples: list[tuple[str, int, int, list[tuple[int, int, int]]]], epochs: int = 12, rate: float = 0.5) -> np.ndarray:
    """Weights (kind by feature) that make the examples' entities likely.

    An example is (text, start, end, entities).  Follows the gradient of the
    log-likelihood with a small pull towards zero.
    """
    prepared = []
    for text, start, end, spans in examples:
        seen = np.zeros((len(KINDS), len(FEATURES)))
        for kind, a, b in spans:
            seen[kind] += features(text, a, b)
        prepared.append((Lattice(text, start, end), seen))
    weights, squares = np.zeros((len(KINDS), len(FEATURES))), np.full((len(KINDS), len(FEATURES)), 1e-6)
    order = np.random.default_rng(5)
    for _ in range(epochs):
        for k in order.permutation(len(prepared)):
            lattice, seen = prepared[k]
            slope = seen - expected(lattice, weights) - 1e-4 * weights
            squares += slope ** 2
            weights += rate * slope / np.sqrt(squares)
    return weights


def clear_examples(text: str) -> list[tuple[str, int, int, list[tuple[int, int, int]]]]:
    """Stretches whose entities the patterns settle: apart from each other, and no match was dropped."""
    spans, found = pattern_spans(text), []
    for start, end in stretches(text):
        inside = sorted((s for s in spans if start <= s[1] and s[2] <= end), key=lambda s: s[1])
        part = text[start:end]
        apart = all(a[2] <= b[1] for a, b in zip(inside, inside[1:]))
        tried = sum(len(p.findall(part)) for p in (_PHONE, _IP))
        if apart and tried <= sum(s[0] in (1, 3) for s in inside) and end - start <= 400:
            found.append((text[max(0, start - 1):end + 1], min(start, 1), min(start, 1) + end - start,
                          [(k, a - start + min(start, 1), b - start + min(start, 1)) for k, a, b in inside]))
    return found


def find_spans(text: str, weights: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, found by a pattern) by kind and start."""
    spans = pattern_spans(text)
    begins, ends = [], []   # of the stretches that patterns cover, put together
    for a, b in sorted((a, b) for _, a, b in spans):
        if ends and a <= ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            begins.append(a)
            ends.append(b)
    added = set()
    for start, end in stretches(text):
        for kind, a, b in best(text, start, end, weights):
            if bisect_left(begins, b) == bisect_right(ends, a):
                added.add((kind, a, b, False))
    return sorted([(*s, True) for s in spans] + list(added))


def learn(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> np.ndarray:
    """Weights learned from stretches of a bounded sample of `docs`."""
    ship_package(docs.sparkSession)
    rows = docs.filter(F.col(text).rlike(r"@|[0-9][0-9().+ -]{5,}[0-9]")).select(F.col(text).alias("text"))
    count = rows.count()
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * min(1, sample / max(1, count))) + 1)

    @F.arrow_udf("array<struct<text: string, start: int, end: int, spans: array<array<int>>>>")
    def clear(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("text", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("spans", pa.list_(pa.list_(pa.int32())))]))
        return pa.array([[dict(zip(("text", "start", "end", "spans"), e)) for e in clear_examples(t.as_py())] for t in texts], kind)

    found = chosen.select(F.explode(clear.asNondeterministic()("text")).alias("e")).select("e.*").distinct()
    examples = found.orderBy(F.xxhash64("text", "start"), "text", "start").limit(sample).collect()
    return train([(r["text"], r["start"], r["end"], [tuple(s) for s in r["spans"]]) for r in examples])


def personal_data(text: Column, weights: np.ndarray) -> Column:
    """Array of (kind, start, end, plain) for a text column, by kind and start.

    Positions count code points, the end excluded; `plain` spans come from the
    patterns.  NULL and empty texts have none.
    """
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))

    @F.arrow_udf("array<struct<kind: int, start: int, end: int, plain: boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = (find_spans(t.as_py() or "", weights) for t in texts)
        return pa.array([[dict(zip(("kind", "start", "end", "plain"), s)) for s in row] for row in rows], kind)

    return spans.asNondeterministic()(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of plain spans, and all spans."""
    docs = read(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_data(F.col("text"), learn(docs)).alias("spans"))
    names = F.array(*[F.lit(k) for k in KINDS])
    plain = F.filter("spans", lambda s: s["plain"])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
