"""Document fingerprints that feel the order of the text: Order MinHash.

A k-mer is three neighbouring words; equal ones are numbered as they occur, so
repeats count. Hashing deals the numbered k-mers into bins. The two least of
each bin are put back into text order and hashed as a tuple: it stays the same
only if both survive an edit in the same order, which ties the number of equal
tuples to the edit distance and not just to shared words.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pieces of text that count as words; longer ones are cut.
WORD = r"\S{1,16}"
BIN_BITS, TUPLE_BITS = 6, 14
#: A hash and a place in the text share one long, so arrays sort as plain numbers.
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, worked out once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _marked(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("long").bitwiseAND(F.lit(PLACE)))


def _same(a: Column, b: Column, bits: int) -> Column:
    return F.shiftright(a, bits) == F.shiftright(b, bits)


def _numbered(kmers: Column) -> Column:
    """Hash each k-mer (sorted, with its place) together with the number of its occurrence."""
    starts = F.filter(F.transform(kmers, lambda x, k: F.when((k == 0) | ~_same(x, F.get(kmers, k - 1), PLACE_BITS), k)),
                      lambda k: k.isNotNull())

    def run(bounds: Column) -> Column:
        return F.flatten(F.transform(bounds, lambda start, k: F.transform(
            F.slice(kmers, start + 1, F.coalesce(F.get(bounds, k + 1), F.size(kmers)) - start),
            lambda x, n: _marked(F.xxhash64(F.shiftright(x, PLACE_BITS), n), x))))

    return _let(starts, run)


def _tuples(least: Column) -> Column:
    """One number per bin: the bin, then the hash of its one or two k-mers in text order."""
    bits = 64 - BIN_BITS

    def joined(x: Column, k: Column) -> Column:
        other = F.get(least, k + 1)
        paired = F.coalesce(_same(x, other, bits), F.lit(False))
        ordered = x.bitwiseAND(F.lit(PLACE)) < other.bitwiseAND(F.lit(PLACE))
        a, b = F.shiftright(x, PLACE_BITS), F.shiftright(other, PLACE_BITS)
        mixed = F.when(~paired, F.xxhash64(a)).when(ordered, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
        number = (F.shiftrightunsigned(x, bits) * F.lit(1 << TUPLE_BITS)).bitwiseOR(
            F.shiftrightunsigned(mixed, 64 - TUPLE_BITS)).cast("int")
        return F.when((k == 0) | ~_same(x, F.get(least, k - 1), bits), number)

    return F.array_compact(F.transform(least, joined))


def signature(text: Column) -> Column:
    """The tuples of ``text`` as an array of numbers, at most one for each of 64 bins.

    Null counts as empty; a text without words has an empty signature. Equal
    texts have equal signatures.
    """
    def kmers(words: Column) -> Column:
        return F.sort_array(F.transform(words, lambda w, k: _marked(
            F.xxhash64(w, F.get(words, k + 1), F.get(words, k + 2)), k)))

    def least(items: Column) -> Column:
        return F.filter(items, lambda x, k: (k < 2) | ~_same(x, F.get(items, k - 2), 64 - BIN_BITS))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return _let(_let(_let(_let(words, kmers), lambda x: F.sort_array(_numbered(x))), least), _tuples)


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either signature in which both have the same tuple; 1 if none is used."""
    bins = F.size(F.array_distinct(F.transform(F.concat(a, b), lambda x: F.shiftright(x, TUPLE_BITS))))
    return F.when(bins == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / bins)


def as_text(signed: Column) -> Column:
    """A signature as a string, five hex digits per tuple."""
    return F.array_join(F.transform(signed, lambda x: F.lower(F.lpad(F.hex(x), 5, "0"))), "")
