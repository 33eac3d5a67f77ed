"""Byte-level BPE by a tokenization automaton.

The automaton reads tokens: a path through it spells a text, and it accepts
exactly the token sequences that byte pair encoding would produce.  All arcs
for one token lead to one state.  At first there is an arc from everywhere for
every byte.  Each merge (u, v) -> w, taken in
priority order, is a small change, the merge gadget:

* wherever u could be read, w can now be read too, and leads to a copy of the
  state after v;
* the state after u loses its arc for v, because u followed by v would have
  been merged; states that were copied from it earlier keep theirs.

So a token sequence is right exactly when every arc along it exists.  Every
prefix of a word has one right sequence, which lets `Automaton.encode` walk a
word from left to right.  Decoding writes out the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.session import ship_package
from lotwise.sources.tables import table_path

#: Words whose ids a Python worker remembers before it starts afresh.
WORD_CACHE = 200_000
#: Arcs whose state is remembered likewise.
ARC_CACHE = 50_000
#: Texts whose ids or letters a task holds at a time; ids take more room than the text.
PIECE = 256
#: Text up to this character is split by a pattern of plain character sets.
LAST_FAST_CHAR = 0x52F
#: The state before any token; the others are named by the token that leads there.
START = -1


def byte_letters() -> dict[str, int]:
    """The visible character that stands for each byte in vocabulary files."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Automaton:
    """The compiled merges.  Tokens are named by their ids."""

    def __init__(self, vocab: dict[str, int], merges: list):
        letters = byte_letters()
        size = max(vocab.values()) + 1
        self.label: list[bytes] = [b""] * size
        self.trie: dict[bytes, int] = {}
        for text, token in vocab.items():
            if all(c in letters for c in text):
                self.label[token] = bytes(letters[c] for c in text)
        self.made = [-1] * size        # merge that brought the token
        self.halves = [(-1, -1)] * size
        self.cut: dict[int, int] = {}  # (state, token) -> merge that took the arc away
        self.seen: dict[int, bool] = {}
        live = {t for t, label in enumerate(self.label) if len(label) == 1}
        for k, merge in enumerate(merges):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            u, v, w = vocab[first], vocab[second], vocab[first + second]
            if w in live:
                raise ValueError(f"two merges make the token {first + second!r}")
            if u in live and v in live and self.has_arc(u, v):
                self._add_gadget(k, u, v, w)
                live.add(w)
        self.seen.clear()
        for token in live:
            label = self.label[token]
            for end in range(1, len(label)):
                self.trie.setdefault(label[:end], -1)
            self.trie[label] = token

    def _add_gadget(self, k: int, u: int, v: int, w: int) -> None:
        self.made[w], self.halves[w] = k, (u, v)
        self.cut[u << 20 | v] = k

    def has_arc(self, state: int, token: int) -> bool:
        """Whether `token` can be read in `state`, the state after that token.

        A merged token's state began as its second half's state at that time,
        so it lacks what had been cut there before.  A merged token got its
        arc where its first half had one at that time, so a cut of the first
        half counts if it came no later.
        """
        made, halves, cut = self.made, self.halves, self.cut
        before = len(made)
        while state >= 0:
            arc, until = token, len(made)
            while arc >= 0:
                k = cut.get(state << 20 | arc)
                if k is not None and k < before and k <= until:
                    return False
                until, arc = made[arc], halves[arc][0]
            before, state = made[state], halves[state][1]
        return True

    def encode(self, word: bytes) -> list[int]:
        """The ids of one pre-split word.

        Follows the longest arc first and steps back from dead ends.  Since a
        prefix has one right sequence, no position is worth reaching twice.
        """
        n = len(word)
        trie, seen = self.trie, self.seen
        reached = bytearray(n + 1)
        path: list[tuple[int, list, int]] = []
        here, at = START, 0
        while at < n:
            arcs = []
            for end in range(at + 1, n + 1):
                token = trie.get(word[at:end])
                if token is None:
                    break
                if token >= 0:
                    arcs.append((end, token))
            while True:
                while not arcs:
                    here, arcs, _ = path.pop()
                end, token = arcs.pop()
                if reached[end]:
                    continue
                arc = here << 20 | token
                ok = seen.get(arc)
                if ok is None:
                    if len(seen) > ARC_CACHE:
                        seen.clear()
                    ok = seen[arc] = self.has_arc(here, token)
                if ok:
                    break
            reached[end] = 1
            path.append((here, arcs, token))
            here, at = token, end
        return [token for _, _, token in path]


def _set_of(kinds: str) -> str:
    """Characters up to LAST_FAST_CHAR of the given major categories, for a pattern."""
    return "".join(re.escape(chr(c)) for c in range(LAST_FAST_CHAR + 1) if unicodedata.category(chr(c))[0] in kinds)


class Codec:
    """Encodes and decodes whole texts with one vocabulary file.

    Supports byte-level BPE files whose added tokens are plain strings.
    """

    def __init__(self, spec: str):
        model = json.loads(spec)
        # The library needs only the rules for splitting, not the vocabulary.
        self.split_rules = json.dumps({**model, "added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        self.automaton = Automaton(model["model"]["vocab"], model["model"]["merges"])
        self.ids_of = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.labels = list(self.automaton.label)
        for text, token in self.ids_of.items():
            self.labels += [b""] * (token + 1 - len(self.labels))
            self.labels[token] = text.encode()
        longest_first = sorted(self.ids_of, key=len, reverse=True)
        self.added = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None
        letter, number, space = _set_of("L"), _set_of("N"), "\t-\r \x85\xa0"
        self.fast = re.compile(
            f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            f"|[{space}]+(?![^{space}])|[{space}]+"
        )
        self.unusual = re.compile(f"[^\0-{chr(LAST_FAST_CHAR)}]")
        self.splitter = None
        self.words = _Words(self.automaton)

    def _split(self, text: str) -> list[str]:
        """Words as the vocabulary's own library splits them.

        Character classes of later scripts depend on the Unicode version, so
        such texts are split by that library itself.
        """
        if not self.unusual.search(text):
            return self.fast.findall(text)
        if self.splitter is None:
            from tokenizers import Tokenizer

            self.splitter = Tokenizer.from_str(self.split_rules).pre_tokenizer
        return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]

    def encode(self, text: str) -> bytes:
        """Ids as packed little-endian unsigned 32-bit integers."""
        if len(self.words) > WORD_CACHE:
            self.words.clear()
        if self.added is None or not self.added.search(text):
            return b"".join(map(self.words.__getitem__, self._split(text)))
        out = []
        for i, part in enumerate(self.added.split(text)):
            if i % 2:
                out.append(struct.pack("<I", self.ids_of[part]))
            elif part:
                out.extend(map(self.words.__getitem__, self._split(part)))
        return b"".join(out)

    def forget(self) -> None:
        """Give back the memory of remembered words."""
        self.words.clear()
        self.automaton.seen.clear()

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that are not UTF-8 become U+FFFD."""
        tokens = struct.unpack(f"<{len(ids) // 4}I", ids)
        return b"".join(map(self.labels.__getitem__, tokens)).decode("utf-8", "replace")


class _Words(dict):
    """Packed ids of each word, computed when first asked for."""

    def __init__(self, automaton: Automaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> bytes:
        ids = self.automaton.encode(word.encode("utf-8", "surrogatepass"))
        packed = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return packed


@lru_cache(maxsize=1)
def _codec(spec: str) -> Codec:
    return Codec(spec)


class Tokenizer:
    """Column functions over one vocabulary file, read once where the job starts."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        with open(path, encoding="utf-8") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(shared.value)
            try:
                for texts in _pieces(batches):
                    yield pa.array([codec.encode(t or "") for t in _strings(texts)], pa.binary())
            finally:   # the worker may go on with other work
                codec.forget()

        @F.arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(shared.value)
            for ids in _pieces(batches):
                yield pa.array([codec.decode(i or b"") for i in _strings(ids)], pa.string())

        self._encode, self._decode = encode.asNondeterministic(), decode.asNondeterministic()

    def encode(self, text: Column) -> Column:
        """Packed ids (little-endian unsigned 32-bit); NULL text counts as empty."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed ids; NULL counts as no ids."""
        return self._decode(ids)


def _pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same values in arrays of at most PIECE; an empty batch stays one."""
    for batch in batches:
        for begin in range(0, max(len(batch), 1), PIECE):
            yield batch.slice(begin, PIECE)


def _strings(column: pa.Array):
    """The values one at a time, so that only one text is held twice."""
    return (value.as_py() for value in column)


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    `vocabulary` defaults to `byte_bpe_50k.json` in the folder that the
    environment variable TOKENIZER_DIR names.  A NULL or empty text has no
    tokens.  Repeated rows each give a row; other columns are not read.
    """
    tokenizer = Tokenizer(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    encoded = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    decoded = encoded.select("doc_id", "ids", tokenizer.decode(F.col("ids")).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
