"""Fingerprints of texts that don't depend on the order of their paragraphs.

Each paragraph is hashed to a wide vector of bits, and a text's fingerprint is the sum of these vectors. So a
paragraph is put in or taken out by one addition or subtraction, and texts with the same paragraphs have equal fingerprints. The bits
also tell how much two texts have in common: read as +1 and -1, the vectors of unrelated paragraphs are
nearly at right angles. Sentences count as well as paragraphs, so a change within a paragraph leaves a likeness.

A vector holds the number of hashed parts, then ``SEEDS * STEP`` numbers of four counters each, added modulo
2^60. Everything is a DataFrame expression; no Python runs on executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SEEDS = 2  # 64-bit hashes of each part
STEP, LANES = 15, 4  # bits in a counter, and counters in a number
COUNTERS = sum(1 << STEP * lane for lane in range(LANES))
MODULUS = (1 << LANES * STEP) - 1  # as a mask
PARAGRAPH, SENTENCE = r"\n", r"\n|(?<=[.!?]) "


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def text_vector(text: Column) -> Column:
    """The fingerprint of a text as an array of bigint; a null text counts as empty, which is one empty paragraph."""
    text = F.coalesce(text, F.lit(""))

    def hashes(seed: int) -> Column:
        return F.concat(F.transform(F.split(text, PARAGRAPH), lambda part: F.xxhash64(F.lit(2 * seed), part)),
                        F.transform(F.split(text, SENTENCE), lambda part: F.xxhash64(F.lit(2 * seed + 1), part)))

    def count(parts: Column, bit: int) -> Column:
        return F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, part: (
            total + F.shiftright(part, bit).bitwiseAND(F.lit(COUNTERS))).bitwiseAND(F.lit(MODULUS)))

    return let(F.array(*map(hashes, range(SEEDS))), lambda parts: F.array(
        F.size(parts[0]).cast("bigint"), *(count(parts[seed], bit) for seed in range(SEEDS) for bit in range(STEP))))


def added(vector: Column, other: Column) -> Column:
    """Fingerprint after the paragraphs of another one were put in."""
    return F.zip_with(vector, other, lambda x, y: (x + y).bitwiseAND(F.lit(MODULUS)))


def removed(vector: Column, other: Column) -> Column:
    """Fingerprint after the paragraphs of another one were taken out."""
    return F.zip_with(vector, other, lambda x, y: (x - y).bitwiseAND(F.lit(MODULUS)))


def fingerprint(vector: Column) -> Column:
    """The vector as a string of hexadecimal digits, 15 for each number."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 15, "0")), "")


def balances(vector: Column) -> Column:
    """How often each bit was 1 rather than 0. Counters that ran over are put right: a balance is small beside 2^15."""
    size = F.lit(1 << STEP)

    def read(numbers: Column) -> Column:
        def lanes(x: Column) -> Column:
            counts = [F.shiftright(x, STEP * lane).bitwiseAND(size - 1) for lane in range(LANES)]
            return F.array(*((F.pmod(2 * c - numbers[0] + size, 2 * size) - size).cast("double") for c in counts))
        return F.flatten(F.transform(F.slice(numbers, 2, SEEDS * STEP), lanes))

    return let(vector, read)


def dot(one: Column, two: Column) -> Column:
    return F.aggregate(F.zip_with(one, two, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def likeness(one: Column, two: Column) -> Column:
    """Estimated share of the parts of two texts that both have, from columns of their ``balances``: 1 for equal fingerprints, about 0 for unrelated texts."""
    shared = F.greatest(F.lit(0.0), dot(one, two))
    return F.when(one == two, 1.0).otherwise(F.least(F.lit(1.0), shared / (dot(one, one) + dot(two, two) - shared)))
