"""Document fingerprints by one-permutation MinHash, in column expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankwise.llm.text import let, words

SHINGLE = 5
BINS = 256
KEPT_BITS = 4
_TRIES = 8


def shingle_hashes(tokens: Column) -> Column:
    """The hash of every shingle; of all tokens together if they are fewer."""
    width = F.lit(SHINGLE)
    return F.when(
        F.size(tokens) > width,
        F.transform(
            F.sequence(F.lit(0), F.size(tokens) - width), lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(SHINGLE)))
        ),
    ).otherwise(F.array(F.xxhash64(tokens)))


def _bin(value: Column) -> Column:
    """The bin of a hash: its first eight bits, as a number from 0."""
    return (F.shiftright(value, 56) + BINS // 2).cast("int")


def binned(hashes: Column) -> Column:
    """The least hash of each bin in one array of BINS places, null where a bin is empty."""

    def least(ordered: Column) -> Column:
        return F.filter(ordered, lambda h, i: (i == 0) | (F.shiftright(h, 56) != F.shiftright(F.get(ordered, i - 1), 56)))

    def spread(values: Column) -> Column:
        held = F.map_from_arrays(F.transform(values, _bin), values)
        return let(held, lambda m: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.try_element_at(m, b)))

    return let(let(F.sort_array(hashes), least), spread)


def densified(bins: Column) -> Column:
    """Fill each empty bin from the first full bin in its own random order of all bins.

    The order is the same for every text, so two texts agree in a filled bin as
    often as in a full one. The first places are drawn one by one; a text so short
    that all of these are empty has its few full bins ranked instead.
    """

    full = F.filter(F.transform(bins, lambda h, b: F.struct(b.alias("b"), h.alias("h"))), lambda e: e["h"].isNotNull())

    def ranked(place: Column, held: Column) -> Column:
        return F.array_min(F.transform(held, lambda e: F.struct(F.xxhash64(place, e["b"]), e["h"].alias("h"))))["h"]

    def drawn(place: Column, attempt: int) -> Column:
        return F.get(bins, F.pmod(F.xxhash64(place, F.lit(attempt)), F.lit(BINS)).cast("int"))

    return let(
        full, lambda held: F.transform(bins, lambda h, b: F.coalesce(h, *(drawn(b, n) for n in range(_TRIES)), ranked(b, held)))
    )


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: the low KEPT_BITS bits of every bin, a hex digit each.

    Equal texts have equal fingerprints. Case does not count; a null text counts
    as empty, and texts without words are equal.
    """
    packed = let(
        let(let(words(F.lower(text)), shingle_hashes), binned),
        lambda bins: F.transform(densified(bins), lambda h: F.substr(F.lit("0123456789abcdef"), (h.bitwiseAND(15) + 1).cast("int"), F.lit(1))),
    )
    return F.array_join(packed, "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of shingles that two texts have in common, from 0 to 1.

    Unlike bins agree in their kept bits once in 2**KEPT_BITS, which is taken off.
    """
    same = F.size(F.filter(F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: a == b), lambda s: s))
    chance = 2.0**-KEPT_BITS
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
