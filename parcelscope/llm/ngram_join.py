"""Similarity join on word n-gram sets (Jaccard) by vertical partitioning.

Every distinct n-gram has a place in one global order, that of its hash.  The order is cut into fragments, and so is
every text's set.

* Candidates.  Two sets as similar as asked differ in a bounded number of n-grams.  With more fragments than that, at
  least one fragment is the same in both, so texts meet where the hashes of a whole fragment agree.  In long texts about
  four in ten fragments of a linked pair agree, so the first ``FRAGMENTS`` of them do: the chance that none does is
  below one in 10**11.  ``fragments=None`` searches by all of them, which can't miss a link.  Equal sets are one node
  from the start.
* Sketches.  A set's n-grams set the bits of a sketch by their parity.  Two sketches never differ in more bits than the
  sets differ in n-grams, so texts that merely share a passage, or are a little less similar than asked, are told apart
  without their sets.  Sets that may differ in more than ``SKETCHED`` n-grams would fill the sketch, so theirs covers
  only the fragments in use.
* Counting.  For a pair that is left, the n-grams in common are counted fragment by fragment and summed.
* Large groups.  All pairs within a group of near copies would grow with its square.  Texts that share a fragment are
  compared with one hub first, the one with the most company.  Only texts that no chain of links joins by then, and
  whose sketches allow a link, are compared with each other, so no link between components is lost.  Where two texts
  share several fragments in a row, they are compared for the first of them only.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from itertools import count as numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.graph import components
from parcelscope.llm.shared import among, as_bytes, mixed, shingle_hashes, stored, word_hashes

COUNTING_FRAGMENTS = 4
CLASS_GROWTH = 1.25
FRAGMENTS = 56
TOGETHER = 500
SKETCH = [f"bits{i}" for i in range(8)]
SKETCHED = 128
CLASSES = f"array<struct<class: bigint, share: double, {', '.join(f'{b}: bigint' for b in SKETCH)}, fragments: array<bigint>>>"


def ngram_set(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams, A-Z lower-cased; a text with fewer words is one n-gram."""
    words = word_hashes(text.lower())
    grams = shingle_hashes(words, min(size, len(words))) if len(words) else words
    return np.unique(grams)


def most_different(total: int, percent: int) -> int:
    """The most n-grams in which two sets of ``total`` n-grams together differ at a similarity of ``percent``."""
    return (100 - percent) * total // (100 + percent)


def size_classes(count: int, percent: int) -> Iterator[tuple[int, int]]:
    """(number, upper bound) of the size classes in which a set of ``count`` n-grams can meet its equals or larger ones."""
    bound = 8
    for number in numbers():
        if bound >= count:
            yield number, bound
        if bound >= 100 * count // percent:
            return
        bound = int(bound * CLASS_GROWTH)


def fragment_count(bound: int, differing: int, percent: int) -> int:
    """More fragments than can differ, by about twice as many as the smallest sets of the class leave empty."""
    smallest = percent / 100 * bound / CLASS_GROWTH
    return differing + 3 + int(2 * differing * math.exp(-smallest / max(1, differing)))


def fragment_classes(grams: np.ndarray, percent: int, most: int | None = FRAGMENTS) -> Iterator[tuple[int, float, np.ndarray, np.ndarray]]:
    """For each size class of a set: its number, the share of the n-gram order that its sketch covers, the sketch, and a
    hash of each of the first ``most`` fragments (None: of all), whose last byte is the class."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams))])
    for number, bound in size_classes(len(grams), percent):
        differing = most_different(2 * bound, percent)
        count = fragment_count(bound, differing, percent)
        used = min(count, most or count)
        place = (grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        edges = np.searchsorted(place, np.arange(used + 1, dtype=np.uint64))
        filled = edges[1:] > edges[:-1]
        hashes = mixed(sums[edges[1:]] - sums[edges[:-1]] + mixed(np.arange(used, dtype=np.uint64) + np.uint64(number << 32)))
        hashes = (hashes & ~np.uint64(255)) | np.uint64(number)
        share = used / count if differing > SKETCHED else 1.0
        sketched = grams[: edges[-1]] if share < 1 else grams
        bits = 64 * len(SKETCH)
        odd = np.bincount((sketched & np.uint64(bits - 1)).astype(int), minlength=bits) & 1
        # ``count - differing`` fragments agree at least; with fewer empty ones, one that agrees has n-grams.
        few_empty = used < count or (~filled).sum() < count - differing
        yield number, share, np.packbits(odd.astype(np.uint8)).view(np.int64), hashes[filled] if few_empty else hashes


def set_key(grams: np.ndarray) -> int | None:
    """A 64-bit name of a set; the empty set has none."""
    if not len(grams):
        return None
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def int64_lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.array([], np.int64), *(a.view(np.int64) for a in arrays)])))


def class_lists(sets: list[np.ndarray], percent: int, most: int | None = FRAGMENTS) -> pa.Array:
    """The size classes of each set as an Arrow column.  Above a similarity of one half, a set of one n-gram is linked
    with its equals only, so it needs none."""
    least = 2 if percent > 50 else 1
    found = [list(fragment_classes(grams, percent, most)) if len(grams) >= least else [] for grams in sets]
    every = [entry for classes in found for entry in classes]
    sketches = np.array([entry[2] for entry in every], np.int64).reshape(-1, len(SKETCH))
    columns = [pa.array([e[0] for e in every], pa.int64()), pa.array([e[1] for e in every], pa.float64())]
    columns += [pa.array(sketches[:, i]) for i in range(len(SKETCH))] + [int64_lists([e[3] for e in every])]
    ends = np.cumsum([0] + [len(classes) for classes in found]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, ["class", "share", *SKETCH, "fragments"]))


def set_column(size: int, details: Callable[[list[np.ndarray]], pa.Array], kind: str) -> Callable[[Column], Column]:
    """A column function: (number of n-grams, key, details) of each text's n-gram set."""

    @F.arrow_udf(f"struct<n: bigint, set: bigint, details: {kind}>")
    def column(texts: pa.Array) -> pa.Array:
        def some(part: pa.Array) -> pa.Array:
            sets = [ngram_set(text, size) for text in as_bytes(part)]
            columns = [pa.array(map(len, sets), pa.int64()), pa.array(map(set_key, sets), pa.int64()), details(sets)]
            return pa.StructArray.from_arrays(columns, ["n", "set", "details"])

        # A few texts at a time, so that a batch's sets never stand in memory together.
        return pa.concat_arrays([some(texts.slice(at, TOGETHER)) for at in range(0, max(1, len(texts)), TOGETHER)])

    return column


def linked(common: str, one: str, other: str, percent: int) -> Column:
    return F.expr(f"100 * {common} >= {percent} * ({one} + {other} - {common})")


def similar_texts(
    df: DataFrame, size: int = 5, percent: int = 80, text: str = "text", key: str = "doc_id", fragments: int | None = FRAGMENTS
) -> DataFrame:
    """One row per row of ``df``: its key, ``n_ngrams`` (size of its set), ``set`` (a name that equal sets share) and
    ``component_id``, the smallest key that a chain of links reaches, its own included.

    Two texts are linked if the Jaccard similarity of their ``size``-word sets is at least ``percent`` / 100.  Texts
    without words (or null) are linked with nothing.  Sets and fragments go by 64-bit hashes.  ``fragments`` is how many
    of a long text's fragments are searched; None takes all, at the price of a shuffle that grows with long texts."""
    read = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    first = set_column(size, lambda sets: class_lists(sets, percent, fragments), CLASSES)
    rows = read.select("key", first("text").alias("s")).select("key", "s.n", "s.set", F.col("s.details").alias("classes"))
    rows = stored(rows, "ngram-fragments")
    links = stored(find_links(read, rows, size, percent), "ngram-links")
    groups = components(links)
    named = rows.select("key", F.col("n").alias("n_ngrams"), "set").join(groups.withColumnRenamed("node", "set"), "set", "left")
    # A text without words is a group of its own; its row's key is all that may name it.
    named = stored(named.withColumn("component", F.coalesce("component", "set")), "ngram-groups")
    least = named.where("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("component_id"))
    alone = F.coalesce("component", F.xxhash64("key"))
    return (
        named.withColumn("component", alone)
        .join(stored(least, "ngram-least"), "component", "left")
        .select(
            F.col("key").alias(key), "n_ngrams", "set",
            F.when(F.col("set").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
        )
    )


def find_links(texts: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between set names that join the same components as all links would."""
    members = stored(meeting_sets(rows), "ngram-members")
    # Company counts within a size class: what a set shares in other classes says nothing about this one's members.
    classed = members.withColumn("class", fragment_class())
    company = classed.groupBy("set", "class").agg(F.sum("company").alias("total"))
    side = F.struct("set", "n", "share", *SKETCH)
    hubs = classed.join(company, ["set", "class"]).groupBy("fragment").agg(F.max(F.struct("total", side.alias("x")))["x"].alias("x"))
    pairs = members.select("fragment", side.alias("y")).join(hubs, "fragment").where("x.set != y.set").where(may_link(percent))
    links = stored(counted_links(texts, rows, pairs, size, percent), "ngram-links")
    near = components(links).withColumnRenamed("node", "set")
    pairs = pairs_apart(members, near, percent)
    return links.union(counted_links(texts, rows, pairs, size, percent))


def pairs_apart(members: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """The pairs (x, y) of sets that share a fragment, may be linked and aren't in one component of ``near`` yet.  A pair
    comes once for each run of fragments that it shares."""
    side = F.struct("set", "n", "share", *SKETCH)
    apart = members.join(near, "set", "left").select("fragment", "before", F.coalesce("component", "set").alias("component"), side.alias("y"))
    others = apart.select("fragment", F.col("before").alias("before_other"), F.col("component").alias("other"), F.col("y").alias("x"))
    pairs = apart.join(others, "fragment").where("x.set < y.set AND component != other")
    # Two sets that also share the fragment before this one have met there.
    return pairs.where("coalesce(before != before_other, true)").where(may_link(percent))


def meeting_sets(rows: DataFrame) -> DataFrame:
    """(fragment, before, company, set, n, share, sketch) of every distinct set at every fragment that others have too.
    ``before`` is the fragment that precedes it in the set's size class, null for the first."""
    sets = rows.where("set IS NOT NULL").groupBy("set").agg(F.first("n").alias("n"), F.first("classes").alias("classes"))
    sets = stored(sets, "ngram-distinct")
    # Both uses of the fragments read the same shuffle.
    chained = "transform(fragments, (f, i) -> struct(f AS fragment, if(i > 0, fragments[i - 1], null) AS before))"
    fragments = sets.select("set", F.explode("classes.fragments").alias("fragments")).select("set", F.expr(f"inline({chained})")).repartition("fragment")
    shared = fragments.groupBy("fragment").agg(F.count("*").alias("company")).where("company > 1")
    sketches = sets.select("set", "n", F.inline("classes")).drop("fragments")
    members = fragments.join(shared, "fragment").withColumn("class", fragment_class())
    return members.join(sketches, ["set", "class"]).drop("class")


def fragment_class() -> Column:
    return F.col("fragment").bitwiseAND(F.lit(255))


def may_link(percent: int) -> Column:
    """Whether the sizes and sketches of x and y allow a link.

    Linked sets differ in few n-grams, and so in few bits.  Where the sketches cover only a share of the order, that share
    of the differences is allowed, and six standard deviations more."""
    differ = F.expr(f"(100 - {percent}) * (x.n + y.n) div (100 + {percent})")
    allowed = differ * F.col("x.share") + 6 * F.sqrt(differ * F.col("x.share") * (1 - F.col("x.share")))
    bits = sum((F.bit_count(F.col(f"x.{b}").bitwiseXOR(F.col(f"y.{b}"))) for b in SKETCH), F.lit(0))
    return (F.abs(F.col("x.n") - F.col("y.n")) <= differ) & (bits <= allowed + 1e-6)


def counted_links(texts: DataFrame, rows: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (x, y) that are linked, by the number of n-grams that they have in common."""
    pairs = stored(pairs.select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct(), "ngram-pairs")
    return compare(pairs, needed_sets(texts, rows, pairs, size)).where(linked("common", "n_a", "n_b", percent)).select("a", "b")


def needed_sets(texts: DataFrame, rows: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """(set, n, fragment, grams): the n-grams of every set in ``pairs``, cut into the fragments for counting."""
    names = pairs.select(F.col("a").alias("set")).union(pairs.select(F.col("b").alias("set"))).distinct()
    names = stored(names, "ngram-names")
    keys = rows.select("key", "set").join(names, "set").groupBy("set").agg(F.min("key").alias("key"))
    grams = set_column(size, int64_lists, "array<bigint>")
    again = among(texts, keys, "key", bits=20).select(grams("text").alias("s")).select("s.*")
    again = among(again.where("set IS NOT NULL"), names, "set", bits=20).join(names, "set", "left_semi").dropDuplicates(["set"])
    parts = [F.struct(F.lit(i).alias("fragment"), F.filter("details", in_fragment(i)).alias("grams")) for i in range(COUNTING_FRAGMENTS)]
    return stored(again.select("set", "n", F.inline(F.array(*parts))), "ngram-sets")


def in_fragment(number: int) -> Callable[[Column], Column]:
    width = 64 - (COUNTING_FRAGMENTS.bit_length() - 1)
    return lambda gram: F.shiftrightunsigned(gram, width) == number


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, n_a, n_b, common) of every pair, counted by fragment and summed."""
    one = sets.select(F.col("set").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("grams").alias("grams_a"))
    other = sets.select(F.col("set").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("grams").alias("grams_b"))
    both = pairs.select("a", "b").join(other, "b").join(one, ["a", "fragment"])
    partial = both.select("a", "b", "n_a", "n_b", F.size(F.array_intersect("grams_a", "grams_b")).alias("common"))
    return partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
