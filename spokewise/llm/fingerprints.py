"""Homomorphic fingerprints of a text's multiset of paragraphs, in built-in expressions only.

Each paragraph is hashed to a vector of 64 signed 16-bit numbers, and a text's fingerprint is the
sum of these vectors modulo 2^32 (Bellare and Micciancio, 1997). So the order of paragraphs does
not matter while their number does, and a stored fingerprint can follow an insertion or a deletion
without the rest of the text. Fingerprints guard against accidents, not against a forger.

A paragraph is a line that is not empty. A null or empty text has the zero fingerprint.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    try_divide,
    unhex,
    xxhash64,
    zeroifnull,
    zip_with,
)

LANES = 64
LANE_BITS = 32
ENTRY_BITS = 16


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a whole text, as an array of ``LANES`` integers."""
    lines = split(coalesce(text, lit("")), "\n")
    digests = transform(F.filter(lines, lambda line: line != ""), _digest)
    return aggregate(
        digests,
        array_repeat(lit(0).cast("long"), LANES),
        lambda sums, digest: transform(
            sums, lambda total, lane: total + _projection_entry(digest, lane)
        ),
        lambda sums: transform(sums, _signed_residue),
    )


def add_paragraphs(stored: Column | str, paragraphs: Column | str) -> Column:
    """The fingerprint after the paragraphs of a text were added to the fingerprinted one."""
    return zip_with(
        stored,
        fingerprint(paragraphs),
        lambda a, b: _signed_residue(a.cast("long") + b),
    )


def delete(stored: Column | str, paragraphs: Column | str) -> Column:
    """The fingerprint after the paragraphs of a text were taken out of the fingerprinted one."""
    return zip_with(
        stored,
        fingerprint(paragraphs),
        lambda a, b: _signed_residue(a.cast("long") - b),
    )


def aggregate_fingerprints(lanes: Column | str) -> Column:
    """An aggregate: the fingerprint of all paragraphs of a group's texts, from their fingerprints.

    It tells whether two copies of a corpus hold the same, however each is ordered or split.
    """
    sums = (zeroifnull(F.sum(get(lanes, lane))) for lane in range(LANES))
    return transform(array(*sums), _signed_residue)


def estimate_similarity(first: Column | str, second: Column | str) -> Column:
    """Estimate, from two fingerprints alone, the share of paragraphs that the texts have in common.

    Lanes are much wider than their entries, so they are random projections of the paragraph
    counts, and their Tanimoto coefficient estimates the Jaccard similarity, give or take 0.07.
    It lies between 0 and 1, and equal fingerprints give exactly 1.
    """
    shared = _dot(first, second)
    either = _dot(first, first) + _dot(second, second) - shared
    return greatest(coalesce(try_divide(shared, either), lit(1.0)), lit(0.0))


def to_hex(lanes: Column | str) -> Column:
    """A fingerprint as lower-case hexadecimal digits, eight to a lane."""
    digits = LANE_BITS // 4
    padded = transform(lanes, lambda lane: lpad(F.hex(_to_unsigned(lane)), digits, "0"))
    return lower(array_join(padded, ""))


def _digest(paragraph: Column) -> Column:
    return unhex(sha2(paragraph, 256))


def _projection_entry(digest: Column, lane: Column) -> Column:
    return shiftright(xxhash64(lane, digest), 64 - ENTRY_BITS)


def _signed_residue(total: Column) -> Column:
    """The value modulo 2^32 that lies closest to zero."""
    return shiftright(shiftleft(total, 64 - LANE_BITS), 64 - LANE_BITS).cast("int")


def _to_unsigned(lane: Column) -> Column:
    return lane.cast("long").bitwiseAND((1 << LANE_BITS) - 1)


def _dot(first: Column | str, second: Column | str) -> Column:
    products = zip_with(first, second, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)
