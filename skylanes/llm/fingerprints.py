"""Document fingerprints from closed syncmers.

A syncmer is a run of ``K`` words whose smallest word hash stands at its first
or last place. Whether a run is chosen depends on its own words alone, so two
texts choose the same anchors wherever they agree, whatever stands around. All
anchors with their places make up the fingerprint, and two fingerprints tell
where both texts agree and which share of all anchors they have in common.
Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylanes.llm.text import letters_apart_column, words_column

# Words of a syncmer.
K = 4
# Low bits of an anchor that hold its place; the hash stands above them.
PLACE_BITS = 31


def _is_closed(hashes: Column, first: Column, i: Column) -> Column:
    """Whether the run from place ``i`` has its smallest hash at an edge; null near the end of the text."""
    inner = F.least(*[F.get(hashes, i + j) for j in range(1, K - 1)])
    return (first <= inner) | (F.get(hashes, i + K - 1) <= inner)


def _run_hash(hashes: Column, first: Column, i: Column) -> Column:
    """A 32-bit hash of the run's words."""
    return F.shiftrightunsigned(F.xxhash64(first, *[F.get(hashes, i + j) for j in range(1, K)]), 32)


def anchors(docs: DataFrame, text: str = "text", out: str = "anchors") -> DataFrame:
    """Add column ``out``: place (in words, from 0) and hash of every closed syncmer, for positional matching.

    Null texts and those of fewer than ``K`` words have no anchors.
    """
    hashes = F.col("_hashes")
    places = F.transform(hashes, lambda x, i: F.struct(i.alias("place"), _run_hash(hashes, x, i).alias("hash")))
    return (
        docs.withColumn("_hashes", F.transform(words_column(letters_apart_column(F.col(text))), lambda w: F.xxhash64(w)))
        .withColumn(
            out,
            F.filter(
                places,
                lambda a: (a["place"] <= F.size(hashes) - K) & _is_closed(hashes, F.get(hashes, a["place"]), a["place"]),
            ),
        )
        .drop("_hashes")
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _packed_runs(hashes: Column) -> Column:
    """Hash and place of each closed syncmer in an array of word hashes, as one number."""

    def chosen(x: Column, i: Column) -> Column:
        packed = F.shiftleft(_run_hash(hashes, x, i), PLACE_BITS) + i
        return F.when(F.get(hashes, i + K - 1).isNotNull() & _is_closed(hashes, x, i), packed)

    return F.array_compact(F.transform(hashes, chosen))


def with_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add column ``out``: all anchors of the text, by hash and then by place.

    Each is one number, the hash times 2^31 plus the place in words. A text
    without an anchor gets one hash of its whole text; null counts as empty. A
    column already named ``out`` is replaced.
    """
    whole = F.array(F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 32), PLACE_BITS))
    return (
        docs.withColumn("_hashes", F.transform(words_column(letters_apart_column(F.col(text))), lambda w: F.xxhash64(w)))
        .withColumn("_runs", _packed_runs(F.col("_hashes")))
        .withColumn(out, F.sort_array(F.when(F.size("_runs") > 0, F.col("_runs")).otherwise(whole)))
        .drop("_hashes", "_runs")
    )


def digest(fingerprint: Column) -> Column:
    """A short string, 32 hexadecimal digits, that is equal for equal fingerprints."""
    halves = [F.lpad(F.lower(F.hex(F.xxhash64(F.lit(i), fingerprint))), 16, "0") for i in range(2)]
    return F.concat(*halves)


def _numbered(fingerprint: Column, side: int) -> Column:
    """Each anchor's hash, its number among those of equal hash, the side, and the place."""

    def number(starts: Column) -> Column:
        runs = F.arrays_zip(starts.alias("start"), F.slice(starts, F.lit(2), F.size(starts)).alias("end"))
        runs = F.filter(runs, lambda r: r["end"].isNotNull())
        return F.flatten(F.transform(runs, lambda r: F.sequence(F.lit(0), r["end"] - r["start"] - 1)))

    before = F.concat(F.array(F.lit(-1).cast("long")), fingerprint)
    both = F.arrays_zip(fingerprint.alias("x"), before.alias("before"))  # one longer: its end closes the last run
    new = lambda p: p["x"].isNull() | (F.shiftright(p["x"], PLACE_BITS) != F.shiftright(p["before"], PLACE_BITS))
    starts = F.array_compact(F.transform(both, lambda p, i: F.when(new(p), i)))
    return F.transform(
        F.arrays_zip(fingerprint.alias("x"), _let(starts, number).alias("nth")),
        lambda p: F.struct(
            F.shiftright(p["x"], PLACE_BITS).alias("hash"),
            p["nth"].alias("nth"),
            F.lit(side).alias("side"),
            p["x"].bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("place"),
        ),
    )


def common_places(a: Column, b: Column) -> Column:
    """Places ``a`` and ``b`` of the anchors that two fingerprints share, in order of place.

    Equal hashes are matched in order of place, the first with the first. A
    match that steps back behind the one before it in ``b`` is left out.
    """

    def matches(merged: Column) -> Column:
        following = F.slice(merged, F.lit(2), F.size(merged))
        pairs = F.arrays_zip(merged.alias("x"), following.alias("y"))
        same = F.filter(pairs, lambda p: (p["x"]["hash"] == p["y"]["hash"]) & (p["x"]["nth"] == p["y"]["nth"]))
        return F.sort_array(F.transform(same, lambda p: F.struct(p["x"]["place"].alias("a"), p["y"]["place"].alias("b"))))

    def in_order(found: Column) -> Column:
        before = F.concat(F.array(F.lit(-1).cast("long")), F.transform(found, lambda m: m["b"]))
        steps = F.arrays_zip(found.alias("match"), before.alias("before"))
        kept = F.filter(steps, lambda s: s["match"].isNotNull() & (s["match"]["b"] > s["before"]))
        return F.transform(kept, lambda s: s["match"])

    merged = F.sort_array(F.concat(_numbered(a, 0), _numbered(b, 1)))
    return _let(_let(merged, matches), in_order)


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors, matched in order of place, among all anchors of two texts."""
    return _let(F.size(common_places(a, b)), lambda n: n / (F.size(a) + F.size(b) - n))
