"""Finds secrets in text: keys given by name or form, and strings that are too random for text.

A string that looks like hexadecimal, base-32 or base-64 is tested as symbols of that encoding:
chi-squared for an even use of the alphabet, the number of runs above and below its middle, and
serial correlation. The sum of the three squared scores is low for random bytes and high for
anything written. How low it gets by chance depends on length, so it is compared with ordinary
text: all documents, each cut to every length in turn. For base-32 and base-64 the text's words are joined, the
latter LikeThis; for hexadecimal, text is encoded. That gives each string a probability of being ordinary, and the
strings are accepted up to the highest probability at which at most ``rate`` of those accepted are
expected to be ordinary (Benjamini-Hochberg over the whole corpus). Text that is itself in base-64,
such as an embedded image, counts as random.

Strings without a digit are words and strings of digits are numbers; neither is tested. Strings that
overlap a key found by name or form are not reported again. A null text is like an empty one; texts
are read whole, whatever their length; rows that repeat an id repeat in the result; other columns
are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalign.llm.tables import utf8, write_and_reread

#: Keys known by name or form, in the order of their report, and the least length of the part that counts.
KINDS = [("assign", re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""",
                               re.ASCII | re.IGNORECASE), 6),
         ("access", re.compile("(AKIA[A-Z0-9]+)"), 20),
         ("hex", re.compile("([0-9a-f]+)"), 24)]
RANDOM = "random"
NAMES = re.compile(b"password|passwd|secret|token|api_?key")
STRING = re.compile(rb"[A-Za-z0-9+/_-]{20,}")

KNOWN = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "kind", "end")]))
OTHER = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "end", "place", "step")]))

#: The symbols of each encoding in order; some have a second set.
ENCODINGS = [(b"0123456789abcdef", b"0123456789ABCDEF"),
             (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",),
             (b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
              b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")]
HEX, BASE32, BASE64 = range(3)
#: A string is compared with ordinary text of the longest of these lengths that it has.
LENGTHS = [20, 24, 32, 40, 56, 80, 128]
#: Scores are counted in steps of a quarter; above the last step nothing is random.
STEPS = 240


def _codes(symbols: bytes) -> np.ndarray:
    table = np.full(256, -1, np.int64)
    table[list(symbols)] = np.arange(len(symbols))
    return table


TABLES = [[_codes(s) for s in symbols] for symbols in ENCODINGS]


def departure(codes: np.ndarray, size: int) -> np.ndarray:
    """How far each row of symbols, 0 to ``size`` - 1, is from random ones: three squared scores, summed."""
    rows, n = codes.shape
    used = np.bincount((codes + size * np.arange(rows)[:, None]).ravel(), minlength=rows * size).reshape(rows, size)
    uneven = ((used ** 2).sum(axis=1) * size / n - n - size + 1) / np.sqrt(2 * (size - 1) * (n - 1) / n)
    high = codes >= size / 2
    turns = ((high[:, 1:] != high[:, :-1]).sum(axis=1) - (n - 1) / 2) / np.sqrt((n - 1) / 4)
    level = (codes - (size - 1) / 2) / np.sqrt((size ** 2 - 1) / 12)
    serial = (level[:, 1:] * level[:, :-1]).sum(axis=1) / np.sqrt(n - 1)
    return np.maximum(uneven, 0) ** 2 + turns ** 2 + serial ** 2


def _steps(codes: np.ndarray, size: int) -> np.ndarray:
    return np.minimum(4 * departure(codes, size), STEPS).astype(np.int64)


def ordinary_steps(text: bytes) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(encoding, length, steps)`` of a whole text cut to each of ``LENGTHS`` that it has."""
    raw = np.frombuffer(text, np.uint8)
    written = {HEX: np.column_stack([raw >> 4, raw & 15]).ravel().astype(np.int64),
               BASE32: TABLES[BASE32][0][np.frombuffer(text.upper(), np.uint8)], BASE64: TABLES[BASE64][0][np.frombuffer(text.title(), np.uint8)]}
    for encoding, codes in written.items():
        codes = codes[codes >= 0]
        for at, n in enumerate(LENGTHS):
            if len(codes) >= n:
                yield encoding, at, _steps(codes[:len(codes) // n * n].reshape(-1, n), len(ENCODINGS[encoding][0]))


def _ordinary(docs: DataFrame) -> Counter:
    """How often ordinary text has each ``(encoding, length, step)``; there are at most some thousands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for text in utf8(batch.column(0)):
                for e, at, steps in ordinary_steps(text or b""):
                    seen[e, at] = seen.get((e, at), 0) + np.bincount(steps, minlength=STEPS + 1)
        rows = [(e, at, step, int(n)) for (e, at), all_ in seen.items() for step, n in enumerate(all_) if n]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 4,
                              ["encoding", "length", "step", "n"])

    counts = docs.select("text").mapInArrow(run, "encoding long, length long, step long, n long")
    return Counter({tuple(r)[:3]: r[3] for r in counts.groupBy("encoding", "length", "step").agg(F.sum("n")).collect()})


def limits(ordinary: Counter, found: Counter, rate: float) -> list[int]:
    """The last step accepted for each encoding and length; -1 where none is."""
    def chance(encoding: int, length: int) -> np.ndarray:
        counts = np.array([ordinary[encoding, length, s] for s in range(STEPS)])
        return (1 + np.cumsum(counts)) / (1 + counts.sum() + ordinary[encoding, length, STEPS])

    chances = {(e, at): chance(e, at) for e in range(len(ENCODINGS)) for at in range(len(LENGTHS))}
    ranked = sorted((chances[e, at][step] if step < STEPS else 1.0, n) for (e, at, step), n in found.items())
    total, so_far, highest = sum(found.values()), 0, 0.0
    for p, n in ranked:
        so_far += n
        if p * total <= rate * so_far:
            highest = p
    return [int(np.searchsorted(c, highest, side="right")) - 1 for c in chances.values()]


def _string_step(string: bytes) -> tuple[int, int] | None:
    """The group (encoding and length) and step of a string that has a digit and another character."""
    raw = np.frombuffer(string, np.uint8)
    digits = (raw >= 48) & (raw <= 57)
    if not digits.any() or digits.all():
        return None
    for e, tables in enumerate(TABLES):
        for table in tables:
            codes = table[raw]
            if (codes >= 0).all():
                at = bisect_right(LENGTHS, len(string)) - 1
                return e * len(LENGTHS) + at, int(_steps(codes[None], len(ENCODINGS[e][0]))[0])
    return None


def text_findings(text: bytes) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int, int]]]:
    """``(start, kind, end)`` of known keys and ``(start, end, group, step)`` of other strings, in code points."""
    strings = list(STRING.finditer(text))
    if not strings and not NAMES.search(text.lower()):
        return [], []
    whole = text.decode()
    known = sorted((m.start(), k, m.end()) for k, (_, pattern, least) in enumerate(KINDS)
                   for m in pattern.finditer(whole) if len(m[1]) >= least)
    others, at, chars = [], 0, 0
    for m in strings:
        chars, at = chars + len(text[at:m.start()].decode()), m.start()
        end = chars + len(m[0])
        if (step := _string_step(m[0])) and not any(a < end and chars < b for a, _, b in known):
            others.append((chars, end, *step))
    return known, others


def find(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)``, one row per document.

    ``spans`` lists ``kind:start:end`` in code points by start; ``base_sha256`` is the SHA-256 of the
    same list without the random strings.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_findings(t or b"") for t in utf8(batch.column(1))]
            known = [[dict(zip(("start", "kind", "end"), x, strict=True)) for x in k] for k, _ in rows]
            others = [[dict(zip(("start", "end", "place", "step"), x, strict=True)) for x in o] for _, o in rows]
            yield pa.record_batch([batch.column(0), pa.array(known, KNOWN), pa.array(others, OTHER)], ["doc_id", "known", "others"])

    found = write_and_reread(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, known array<struct<start:long,kind:long,end:long>>, "
             "others array<struct<start:long,end:long,place:long,step:long>>"), "secrets")
    steps = found.select(F.explode("others").alias("x")).groupBy("x.place", "x.step").count().collect()
    counts = Counter({(*divmod(r[0], len(LENGTHS)), r[1]): r[2] for r in steps})
    last = F.array(*map(F.lit, limits(_ordinary(docs), counts, rate) if counts else [-1]))
    random = F.transform(F.filter("others", lambda x: x["step"] <= F.get(last, x["place"].cast("int"))),
                         lambda x: F.struct(x["start"].alias("start"), F.lit(len(KINDS)).cast("long").alias("kind"), x["end"].alias("end")))
    names = F.array(*(F.lit(k) for k, _, _ in KINDS), F.lit(RANDOM))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(
            ":", F.get(names, x["kind"].cast("int")), x["start"].cast("string"), x["end"].cast("string"))), ",")

    def number(kind):
        return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long")

    return found.select(
        "doc_id", *(number(k).alias(f"n_{name}") for k, (name, _, _) in enumerate(KINDS)),
        F.sha2(listed("known").cast("binary"), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("known", random))).alias("spans"))
