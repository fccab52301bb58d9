"""Order MinHash fingerprints: likeness of texts that falls with edits and with reordering.

The k-mers of a text are its runs of five words, each numbered by its
occurrence, so repeats count.  One hash deals them into bins; in every bin the
two with the smallest hashes are selected and, in the order in which the text
has them, hashed into one value.  Two texts agree in a bin if the same k-mers
were selected and stand in the same order.

Everything is a column expression.  Hashes and places are packed into one long
each, so that sorting is sorting of numbers and a text of n words takes
O(n log n) steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 5
BINS_LOG2 = 6
_LOW = 0xFFFFFFFF
# Binary search steps; a k-mer may occur up to 2**27 times.
_STEPS = [1 << k for k in reversed(range(27))]


def _pack(hash32: Column, place: Column) -> Column:
    return F.shiftleft(hash32.cast("long"), 32).bitwiseOR(place.cast("long"))


def _key(packed: Column) -> Column:
    return F.shiftright(packed, 32)


def _occurrence(kmers: Column, x: Column, i: Column) -> Column:
    """How many equal k-mers stand before place ``i`` of the sorted ``kmers``."""
    def equal_at(back: Column) -> Column:
        return F.coalesce(_key(F.get(kmers, i - back)) == _key(x), F.lit(False))

    count = F.aggregate(F.lit(_STEPS), F.lit(0), lambda n, step: F.when(equal_at(n + step), n + step).otherwise(n))
    return F.when(equal_at(F.lit(1)), count).otherwise(0)


def _bin(packed: Column) -> Column:
    return F.shiftright(packed, 64 - BINS_LOG2)


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, an array with one value for each bin that has k-mers.

    Texts with the same words have the same fingerprint.  A text with fewer
    than five words is one k-mer; a null text or one without words has an empty
    fingerprint.  ``out`` must be a new name.
    """
    words, kmers, dealt, chosen = (f"{out}_{step}" for step in ("words", "kmers", "dealt", "chosen"))
    number = lambda i, k: F.get(F.col(words), i + k)
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0)))
    df = df.withColumn(words, F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), ""), lambda w: F.hash(w)))
    df = df.withColumn(kmers, F.when(F.size(words) > 0, F.sort_array(F.transform(
        starts, lambda i: _pack(F.hash(*[number(i, k) for k in range(WORDS)]), i)))).otherwise(F.array().cast("array<bigint>")))
    df = df.withColumn(dealt, F.sort_array(F.transform(
        kmers, lambda x, i: _pack(F.hash(_key(x), _occurrence(F.col(kmers), x, i)), x.bitwiseAND(F.lit(_LOW))))))
    df = df.withColumn(chosen, F.filter(
        dealt, lambda x, i: F.coalesce(_bin(F.get(F.col(dealt), i - 2)) != _bin(x), F.lit(True))))

    def joined(x: Column, i: Column) -> Column:
        after = F.get(F.col(chosen), i + 1)
        second = F.when(_bin(after) == _bin(x), after)
        in_order = second.isNull() | (x.bitwiseAND(F.lit(_LOW)) < second.bitwiseAND(F.lit(_LOW)))
        pair = F.when(in_order, F.hash(_key(x), _key(second))).otherwise(F.hash(_key(second), _key(x)))
        first = F.coalesce(_bin(F.get(F.col(chosen), i - 1)) != _bin(x), F.lit(True))
        return F.when(first, (_bin(x) + (1 << BINS_LOG2 - 1)) * 65536 + pair.bitwiseAND(F.lit(0xFFFF)))

    return df.withColumn(out, F.array_compact(F.transform(chosen, joined))).drop(words, kmers, dealt, chosen)


def likeness(a: str, b: str) -> Column:
    """Share of the bins filled in either fingerprint that agree, 0 to 1; two empty ones are alike."""
    bins = lambda c: F.transform(c, lambda x: F.shiftright(x, 16))
    filled = F.size(F.array_union(bins(a), bins(b)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / filled)


def as_text(fingerprint: str) -> Column:
    """The fingerprint as a string, six hexadecimal digits for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 6, "0")), "")
