"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its runs of five words, each weighted by how often it occurs.
Every term draws gamma-distributed numbers from its own hash.  They give the term a consistent
sample of its weight and a rank, and the lowest rank in each bin of terms enters the signature.  Two
signatures then agree in a share of their bins that estimates the generalised Jaccard
similarity of the weighted sets: the sum of smaller weights over the sum of larger ones.

A term that is repeated must count in more than one bin.  Its weight is cut into layers that double in size, and each
layer into equal parts in bins of their own.  Two texts cut the weight they share alike, whatever the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: Terms are spread over 128 bins; each bin gives one sample of 17 bits.
BIN_BITS = 7
SAMPLE_BITS = 17


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once although ``use`` may read it for every element."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Sorted 64-bit hashes of all runs of words; fewer words are one run, no words give none."""
    words = F.array_remove(F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\v\f\r", " " * 5), " "), "")

    def runs(row: Column) -> Column:
        starts = F.slice(row, 1, F.greatest(F.size(row) - (shingle_words - 1), F.least(F.size(row), F.lit(1))))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *(F.get(row, i + k) for k in range(1, shingle_words))))

    return F.sort_array(_with(words, runs))


def weighted_shingles(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Distinct runs of words as structs of ``term``, a hash, and ``weight``, how often it occurs."""

    def counted(hashes: Column) -> Column:
        places = F.when(F.size(hashes) > 0, F.sequence(F.lit(0), F.size(hashes) - 1))
        firsts = F.filter(places, lambda i: (i == 0) | (F.get(hashes, i) != F.get(hashes, i - 1)))
        return _with(firsts, lambda at: F.transform(at, lambda i, k: F.struct(
            F.get(hashes, i).alias("term"), (F.coalesce(F.get(at, k + 1), F.size(hashes)) - i).alias("weight"))))

    return _with(shingle_hashes(text, shingle_words), counted)


def spread_weights(terms: Column) -> Column:
    """The terms' weights dealt out over the bins, as structs of ``term``, ``weight`` and ``bin``.

    The first occurrence stays whole in the term's own bin.  The following 1, 2, 4 and 8 form layers of as many
    parts, and each layer beyond has a part in every bin.
    """
    bins = 1 << BIN_BITS
    once = F.transform(terms, lambda t: F.struct(t["term"].alias("term"), F.lit(1.0).alias("weight"),
                                                 F.shiftrightunsigned(t["term"], 64 - BIN_BITS).cast("int").alias("bin")))

    def layers(t: Column) -> Column:
        digits = F.length(F.bin((t["weight"] - 1).cast("bigint")))
        return F.flatten(F.transform(F.sequence(F.lit(0), digits - 1), lambda power: parts(t, power)))

    def parts(t: Column, power: Column) -> Column:
        below = F.pow(F.lit(2.0), power)
        count = F.when(below < 16, below).otherwise(float(bins))
        held = F.least(t["weight"] - below, below) / count
        first = F.xxhash64(t["term"], power)
        return F.transform(F.sequence(F.lit(0), count.cast("int") - 1), lambda k: F.struct(
            F.xxhash64(first, k).alias("term"), held.alias("weight"),
            F.pmod(F.pmod(first, F.lit(bins)) + k * (bins / count), F.lit(bins)).cast("int").alias("bin")))

    repeated = F.filter(terms, lambda t: t["weight"] > 1)
    return F.concat(once, F.flatten(F.transform(repeated, layers)))


def _log_uniforms(bits: Column, width: int) -> Column:
    """Logarithm of the product of two numbers between 0 and 1 drawn from the low bits of a hash."""
    mask = F.lit((1 << width) - 1)
    a, b = (F.shiftrightunsigned(bits, k * width).bitwiseAND(mask).cast("double") + 0.5 for k in (0, 1))
    return F.ln(a * b) - 2 * width * log(2)


def signatures(docs: DataFrame, keys: list[str], texts: list[str], shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``keys`` and, for each column in ``texts``, its samples in the array ``<text>_signature``.

    ``keys`` must tell rows apart; rows with equal keys are taken as one text in parts.  If ``docs``
    is already partitioned by some of the keys, nothing moves.  Null, empty and blank texts get empty
    arrays.  A task holds at most one sample per text and bin in memory.
    """
    own = [F.struct(F.lit(k).alias("which"), F.col(t).alias("text")) for k, t in enumerate(texts)]
    each = docs.select(*keys, F.explode(F.array(*own)).alias("own"))
    terms = each.select(*keys, "own.which", F.explode_outer(_with(
        weighted_shingles(F.col("own.text"), shingle_words), spread_weights)).alias("t")).select(*keys, "which", "t.*")
    drawn = terms.select(*keys, "which", "bin", "term", F.ln("weight").alias("log_weight"),
                         F.xxhash64("term", F.lit(1)).alias("a"), F.xxhash64("term", F.lit(2)).alias("b"))
    shift = F.shiftrightunsigned("a", 42).cast("double") * 2.0 ** -22
    sized = drawn.select(*keys, "which", "bin", "term", "b", "log_weight", (-_log_uniforms(F.col("a"), 21)).alias("shape"),
                         shift.alias("shift"))
    sized = sized.withColumn("level", F.floor(F.col("log_weight") / F.col("shape") + F.col("shift")))
    rank = F.ln(-_log_uniforms(F.col("b"), 32)) - F.col("shape") * (F.col("level") - F.col("shift") + 1)
    sample = (F.col("term") + F.col("level") * 40503).bitwiseAND(F.lit((1 << SAMPLE_BITS) - 1))
    ranked = sized.select(*keys, "which", "bin",
                          (((rank + 96) * 2.0 ** 24).cast("long") * F.lit(1 << SAMPLE_BITS) + sample).alias("sample"))
    lowest = ranked.groupBy(*keys, "which", "bin").agg(F.min("sample").alias("sample"))
    value = F.col("bin") * F.lit(1 << SAMPLE_BITS) + F.col("sample").bitwiseAND(F.lit((1 << SAMPLE_BITS) - 1))
    return lowest.groupBy(*keys).agg(*(F.sort_array(F.collect_list(F.when(F.col("which") == k, value)))
                                       .alias(f"{t}_signature") for k, t in enumerate(texts)))


def fingerprint(samples: Column) -> Column:
    """A signature as text: six hex digits for each sample."""
    return F.array_join(F.transform(samples, lambda x: F.lower(F.lpad(F.hex(x), 6, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two texts from their signatures; 1 if both are empty."""
    bins = F.array_union(*(F.transform(s, lambda x: F.shiftright(x, SAMPLE_BITS)) for s in (a, b)))
    return F.when(F.size(bins) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(bins))
