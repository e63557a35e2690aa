import os
import random
import zlib
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from catalign.llm import byte_pairs, token_files

TEXTS = [None, "", " ", "a", "Don't  stop!! it's 123,456\n\n\tOK ", "x<|endoftext|>y <|startoftext|> Z", "É é ñ 日本語 😀   z",
         "aaaaaaaaaaaaaaaaaaaa" * 40, "  lead", "trail  ", "'S 'll can'tve", "\x00\x01", "ΣΑΣ İ ǅ"]
RNG = random.Random(7)
TEXTS += ["".join(RNG.choices("abcdeth in'sé.,!1 \n\tß日", k=RNG.randint(1, 300))) for _ in range(120)]


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_byte_pairs_match_the_library(documents):
    tokenizer = library("byte_bpe_50k.json")
    got = {r.doc_id: r for r in byte_pairs.round_trip(documents(TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(decoded.encode()).hexdigest()), text
        assert decoded == (text or "")
    assert {r.doc_id: len(r.ids) for r in byte_pairs.encoded(documents(TEXTS)).collect()} == {i: r.n_tokens for i, r in got.items()}


def test_token_files_hold_the_librarys_ids(documents):
    tokenizer = library("word_bpe_49k.json")
    got = {r.doc_id: r for r in token_files.token_index(documents(TEXTS, first_id=5)).collect()}
    start = 0
    for i, text in enumerate(TEXTS, 5):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (
            start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
    assert token_files.token_index(documents([])).count() == 0
