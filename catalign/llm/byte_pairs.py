"""Byte-pair encoding and decoding with a public vocabulary file.

A piece of text starts as a linked list of its bytes' symbols. A priority queue
holds neighbouring pairs by merge rank; the lowest is merged and its new
neighbours are queued. Entries whose symbols have changed meanwhile are skipped.
Decoding joins the vocabulary's strings.

The vocabulary is a file of the tokenizers library with a byte-level BPE model.
Strings of its special tokens in a text become those tokens, as that library does
by default. A null text encodes like an empty one, to no ids. Rows that repeat an
id repeat in the result; other columns are ignored; an empty table gives an empty
result.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.llm.tables import utf8

#: How the byte-level model cuts text before merging: contractions, then runs of letters, digits,
#: other characters, and white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MOST_REMEMBERED = 300_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class BytePairs:
    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, symbols = spec["model"], byte_symbols()
        byte_of = {s: b for b, s in symbols.items()}
        ids = model["vocab"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.first = [ids[symbols[b]] for b in range(256)]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        strings = {i: bytes(map(byte_of.__getitem__, s)) for s, i in ids.items()}
        strings |= {i: s.encode() for s, i in special.items()}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        ids = [self.first[b] for b in piece]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merges, end = self.merges, len(ids)
        queue = [(*found, i, ids[i], ids[i + 1]) for i in range(end - 1) if (found := merges.get((ids[i], ids[i + 1])))]
        heapify(queue)
        while queue:
            _, new, i, left, right = heappop(queue)
            j = after[i]
            if ids[i] != left or j == end or ids[j] != right:
                continue
            ids[i], ids[j] = new, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if found := merges.get((new, ids[k])):
                    heappush(queue, (*found, i, new, ids[k]))
            h = before[i]
            if h >= 0 and (found := merges.get((ids[h], new))):
                heappush(queue, (*found, h, ids[h], new))
        return tuple(i for i in ids if i >= 0)

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        known = self.known
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            for piece in PIECES.findall(part):
                ids = known.get(piece)
                if ids is None:
                    ids = self.merge(piece.encode())
                    if len(known) >= MOST_REMEMBERED:
                        known.clear()
                    known[piece] = ids
                out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    """One encoder per Python worker, so that later tasks find the pieces of earlier ones."""
    return BytePairs(definition)


def vocabulary_file(folder: str | None, name: str) -> str:
    """The text of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def round_trip(docs: DataFrame, folder: str | None = None, name: str = "byte_bpe_50k.json") -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of each text's ids, as decimals joined
    by commas, and of the text decoded from them."""
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary_file(folder, name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition.value)
        decimal = list(map(str, range(len(pairs.strings))))
        for batch in batches:
            n, ids_digest, text_digest = [], [], []
            for text in utf8(batch.column(1)):
                ids = pairs.encode((text or b"").decode())
                n.append(len(ids))
                ids_digest.append(sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_digest.append(sha256(pairs.decode(ids).encode()).hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(ids_digest, pa.string()),
                                   pa.array(text_digest, pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded(docs: DataFrame, folder: str | None = None, name: str = "byte_bpe_50k.json") -> DataFrame:
    """``(doc_id, ids)``: the token ids of each text."""
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary_file(folder, name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [pairs.encode((t or b"").decode()) for t in utf8(part.column(1))]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")
