"""Text folding expressions used as match keys.

All functions here return Spark ``Column`` expressions built only from
built-in SQL functions (``translate``, ``regexp_replace``, ``lower`` ...), so
they run inside whole-stage code generation and never call Python per row.

Folding follows the Unicode rule "canonical decomposition, then drop every
nonspacing combining mark (category Mn)". Spark has no normalization
function, so the decomposition of precomposed characters is precomputed once
from :mod:`unicodedata` into a ``translate`` table (character -> base
character), and combining marks already present in the input are removed with
``\\p{Mn}``. Characters whose decomposition has several base characters (Hangul
syllables and some Indic vowel signs) are taken apart one by one, in the strings
that hold any.

Case mapping is folded into the same ``translate`` table (one pass, no
per-row case-mapping library call); only strings holding a character whose
case mapping has several characters fall back to Spark's ``lower``/``upper``.

White space means what Python's ``str.isspace`` accepts (this includes the
no-break space and the ASCII separators 0x1C-0x1F): ends are trimmed with
``trim(str, chars)`` and inner runs matched by the Unicode White_Space class.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _base(ch: str) -> str:
    """``ch`` after canonical decomposition with nonspacing marks removed."""
    dec = unicodedata.normalize("NFD", ch)
    if dec == ch:
        return ch
    return "".join(c for c in dec if unicodedata.category(c) != "Mn")


# Capital letters whose lower case depends on the position in the word (Greek
# capital sigma becomes final sigma at the end of a word).
CONTEXT_CASED = "Σ"


@functools.lru_cache(maxsize=None)
def _fold_table(case: str) -> tuple[str, str, str]:
    """``translate`` table folding accents and, for ``case`` ``lower`` or
    ``upper``, letter case in one pass: (from, to, special).

    Characters that fold to one character map to it; characters that fold to
    nothing come last in ``from`` with no partner, so ``translate`` deletes
    them. ``special`` lists characters whose case mapping has several
    characters (``ß`` -> ``SS``); strings holding one take the built-in case
    function instead.
    """
    src, dst, dropped, special = [], [], [], []
    for cp in range(0x30000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        base = _base(ch)
        if case == "lower":
            mapped = base.lower()
        elif case == "upper":
            mapped = base.upper()
        else:
            mapped = base
        if mapped == ch:
            continue
        if case == "lower" and ch in CONTEXT_CASED:
            special.append(ch)
        elif not mapped:
            dropped.append(ch)
        elif len(mapped) == 1:
            src.append(ch)
            dst.append(mapped)
        elif len(base) == 1 and base != mapped:
            special.append(ch)
    return "".join(src) + "".join(dropped), "".join(dst), "".join(special)


@functools.lru_cache(maxsize=1)
def _several_bases() -> dict[str, str]:
    """Characters that fold to several, Hangul syllables aside."""
    return {ch: base for ch in map(chr, range(0xA0, 0x30000))
            if not 0xAC00 <= ord(ch) <= 0xDFFF and len(base := _base(ch)) > 1}


def _taken_apart(c: Column) -> Column:
    """``c`` with every character that has several base characters replaced by them.

    A Hangul syllable's place in its block gives its lead consonant, vowel and tail.
    """
    parts = _several_bases()
    known = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))
    leads, vowels, tails = ("".join(map(chr, range(a, a + n))) for a, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))

    def apart(ch: Column) -> Column:
        place = F.ascii(ch) - 0xAC00
        letters = [F.substring(F.lit(leads), F.floor(place / 588).cast("int") + 1, 1),
                   F.substring(F.lit(vowels), F.floor(place % 588 / 28).cast("int") + 1, 1),
                   F.when(place % 28 > 0, F.substring(F.lit(tails), (place % 28).cast("int"), 1)).otherwise("")]
        return F.when(place.between(0, 11171), F.concat(*letters)).otherwise(F.coalesce(F.try_element_at(known, ch), ch))

    cls = "[\\x{AC00}-\\x{D7A3}" + "".join(f"\\x{{{ord(ch):X}}}" for ch in parts) + "]"
    return F.when(c.rlike(cls), F.array_join(F.transform(F.split(c, ""), apart), "")).otherwise(c)


@functools.lru_cache(maxsize=1)
def whitespace_chars() -> str:
    """Every code point Python's ``str.isspace`` accepts."""
    return "".join(chr(cp) for cp in range(0x110000) if chr(cp).isspace())


def whitespace_class() -> str:
    """A Java regex class equal to ``str.isspace``: the Unicode White_Space
    property plus the ASCII separators 0x1C-0x1F."""
    return r"(?U)[\s\x{1C}-\x{1F}]"


def _folded(c: Column, case: str) -> Column:
    src, dst, special = _fold_table(case)
    out = F.regexp_replace(F.translate(c, src, dst), r"\p{Mn}", "")
    # most texts are plain ASCII by now, which is quick to see
    out = F.when(F.octet_length(out) == F.char_length(out), out).otherwise(_taken_apart(out))
    if special and case in ("lower", "upper"):
        fallback = F.lower(out) if case == "lower" else F.upper(out)
        cls = "[" + "".join(f"\\x{{{ord(ch):X}}}" for ch in special) + "]"
        out = F.when(out.rlike(cls), fallback).otherwise(out)
    return out


def strip_accents(c: Column) -> Column:
    """Canonical decomposition with nonspacing marks removed (``á`` -> ``a``)."""
    return _folded(c, "none")


def trim_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip`` semantics)."""
    return F.trim(c, F.lit(whitespace_chars()))


def _as_text(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def clean_text(col: str | Column) -> Column:
    """Fold a job title: NULL as empty, accents removed, lower case, white-space
    runs collapsed to one space, ends trimmed; punctuation and digits kept."""
    folded = _folded(_as_text(col), "lower")
    return trim_whitespace(F.regexp_replace(folded, whitespace_class() + "+", " "))


def upper_match_key(col: str | Column) -> Column:
    """Fold a place name: accents removed, upper case, ends trimmed, inner
    spacing kept exactly."""
    return trim_whitespace(_folded(_as_text(col), "upper"))


def lower_match_key(col: str | Column) -> Column:
    """Fold an education value: accents removed, lower case, ends trimmed,
    inner spacing kept exactly."""
    return trim_whitespace(_folded(_as_text(col), "lower"))


def parent_code(col: str | Column) -> Column:
    """Digits before the first dot of a dotted code (``01100.001`` -> ``01100``);
    NULL when the code does not start with digits followed by a dot."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, r"^([0-9]+)\.", 1), F.lit(""))


def pair_label(a: str | Column, b: str | Column, len_a: int = 15, len_b: int = 25) -> Column:
    """Short label for a pair: the first ``len_a`` characters of ``a``, ``" / "``,
    then the first ``len_b`` characters of ``b`` (code points, not bytes)."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return F.concat(F.substring(ca, 1, len_a), F.lit(" / "), F.substring(cb, 1, len_b))
