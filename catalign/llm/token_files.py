"""Token ids of documents as Parquet files that can be read in part.

Rows are in ascending id order across and within files: ``doc_id``, ``n_tokens``
and the list ``ids``. Ids are dictionary or delta encoded; row groups and pages
have set sizes, and the page indexes of ``doc_id`` let a reader fetch some
documents, or the lengths alone, without the rest of the file.

Words are encoded by the tokenizers library and remembered, unless they are very long.
The vocabulary drops white space between words, so a text's ids are those of its words in
turn. Texts in which a special token's string or the control character ``MARK`` occurs are
encoded whole.

A null text is like an empty one: its only id is the end id. Ids must be unique.
Other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from catalign.llm.byte_pairs import vocabulary_file
from catalign.llm.order import running_total
from catalign.llm.tables import utf8, words, write_and_reread
from catalign.session import scratch_path

ROW_GROUP_BYTES = 32 * 2**20
PAGE_BYTES = 256 * 2**10
#: About 200 MB in each Python worker.
MOST_REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
END = 2
MARK = b"\x01"


class WordEncoder:
    """Texts to token ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = self.tokenizer.get_added_tokens_decoder().values()
        self.whole = [MARK, *(t.content.encode() for t in special)]
        self.mark_id = self._ids(MARK)[0]
        self.lowers = self._ids(b"A").tolist() == self._ids(b"a").tolist()  # then words differing in case are one
        suffix = json.loads(definition)["model"].get("end_of_word_suffix") or "\0"
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: bytes) -> np.ndarray:
        ids = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids
        return np.frombuffer(array("I", ids), np.uint32).astype("<u4", copy=False)

    def _remember(self, new: list[bytes]) -> None:
        """Encode words in two calls. Words of ASCII letters end with a token that says so; ``MARK`` stands
        as a word between the others and shows where each ends."""
        plain = [w for w in new if w.isalpha()]
        ids = self._ids(b" ".join(plain))
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) == len(plain):
            raw = ids.tobytes()
            self.known.update(zip(plain, [raw[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))
            new = [w for w in new if not w.isalpha()]
        if new:
            ids = self._ids((b" " + MARK + b" ").join(new))
            marks, raw = 4 * np.flatnonzero(ids == self.mark_id), ids.tobytes()
            cuts = zip([0, *(marks + 4).tolist()], [*marks.tolist(), len(raw)], strict=True)
            self.known.update(zip(new, [raw[a:b] for a, b in cuts], strict=True))

    def encode(self, text: bytes) -> bytes:
        lower = text.lower() if self.lowers else text
        if any(s in lower for s in self.whole):
            return self._ids(text).tobytes()
        tokens = words(lower)
        new = list(set(tokens).difference(self.known))
        if len(self.known) + len(new) > MOST_REMEMBERED:
            self.known.clear()
            new = list(set(tokens))
        if new:
            self._remember(new)
        ids = b"".join(map(self.known.__getitem__, tokens))
        for w in new:
            if len(w) > LONGEST_REMEMBERED:
                del self.known[w]
        return ids


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks find the words of earlier ones."""
    return WordEncoder(definition)


def write_tokens(docs: DataFrame, path: str, folder: str | None = None, name: str = "word_bpe_49k.json",
                 end: int = END) -> None:
    """Encode every text, append ``end``, and write the files to the new folder ``path``."""
    definition = docs.sparkSession.sparkContext.broadcast(vocabulary_file(folder, name))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = word_encoder(definition.value), np.array([end], "<u4").tobytes()
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(t or b"") + last for t in utf8(part.column(1))]
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(ids), "<i4"))
                yield pa.record_batch([part.column(0), pa.array(np.diff(ends), pa.int32()), lists],
                                      ["doc_id", "n_tokens", "ids"])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "doc_id long, n_tokens int, ids array<int>")
     .write.option("parquet.writer.version", "PARQUET_2_0").option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES).option("parquet.enable.dictionary", "true").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` from the files: each document's position in the token
    stream, its length, and the CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            flat, ends = ids.flatten().to_numpy().astype("<i4"), np.cumsum([0, *ids.value_lengths().to_pylist()])
            crc = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.record_batch([batch.column(0), np.diff(ends), pa.array(crc, pa.int64())],
                                  ["doc_id", "n_tokens", "ids_crc32"])

    stored = spark.read.schema("doc_id long, n_tokens int, ids array<int>").parquet(path)
    digests = write_and_reread(
        stored.select("doc_id", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids_crc32 long"), "digests")
    return running_total(digests, [F.col("doc_id")], F.col("n_tokens"), "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def token_index(docs: DataFrame, folder: str | None = None, name: str = "word_bpe_49k.json") -> DataFrame:
    """Write the token files of a table under the shared checkpoint folder and read them back."""
    path = scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, path, folder, name)
    return read_tokens(docs.sparkSession, path)
