"""Order-independent document fingerprints that can be updated paragraph by paragraph."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A fingerprint is an array of longs. The first LANES are sums of paragraph hashes modulo
# 2**62. The rest are counts in LEVELS x PLACES places, as a sorted list of those that aren't
# zero: the place in the high bits, its count in the low ones. Each word pair of a paragraph
# adds 1 in one place of level 0, every 8th distinct pair also in level 1, every 64th in
# level 2 and so on. The last level suits the longest text that a string can hold.
LANES = 4
LEVELS, PLACE_BITS, COUNT_BITS = 9, 12, 40
_FULL = (1 << PLACE_BITS) // 10  # with more places taken, unrelated pairs meet too often
_COUNT = (1 << COUNT_BITS) - 1
_MODULUS = (1 << 62) - 1


def _lane_sum(paragraphs: str, lane: int) -> Column:
    hashes = F.transform(paragraphs, lambda p: F.xxhash64(p, F.lit(lane)))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (total + h.bitwiseAND(F.lit(_MODULUS))).bitwiseAND(F.lit(_MODULUS)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _counted(places: Column) -> Column:
    """Each distinct place with the number of times it occurs."""

    def entries(ordered: Column) -> Column:
        starts = F.filter(F.transform(ordered, lambda x, k: F.when(~x.eqNullSafe(F.get(ordered, k - 1)), k)), lambda k: k.isNotNull())
        entry = lambda start, end: F.shiftleft(F.get(ordered, start), COUNT_BITS) + F.coalesce(end, F.size(ordered)) - start
        return _with(starts, lambda at: F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.when(a.isNotNull(), entry(a, b))))

    return _with(F.sort_array(places), entries)


def _entries(fingerprint: Column) -> Column:
    return F.slice(fingerprint, LANES + 1, F.size(fingerprint))


def _place(entry: Column) -> Column:
    return F.shiftright(entry, COUNT_BITS)


def _count(entry: Column) -> Column:
    return entry.bitwiseAND(F.lit(_COUNT))


def with_fingerprint(docs: DataFrame, text: str, into: str) -> DataFrame:
    """Add the fingerprint of a text's paragraphs (its lines) as an array of longs.

    Texts with the same paragraphs in any order have the same fingerprint; a null text has
    that of an empty one. Every other column stays; one called ``into`` is replaced.
    """
    paragraphs, pairs = f"{into}_paragraphs", f"{into}_pairs_0"
    found = docs.withColumn(paragraphs, F.split(F.coalesce(F.col(text), F.lit("")), "\n"))

    def neighbours(paragraph: Column) -> Column:
        words = F.split(paragraph, " ")
        return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))

    found = found.withColumn(pairs, F.flatten(F.transform(paragraphs, neighbours)))
    for level in range(1, LEVELS):
        # The bits above those that name the place choose the level.
        finer = F.filter(f"{into}_pairs_{level - 1}", lambda h: F.shiftrightunsigned(h, PLACE_BITS + 3 * (level - 1)).bitwiseAND(F.lit(7)) == 0)
        found = found.withColumn(f"{into}_pairs_{level}", finer)
    lanes = [_lane_sum(paragraphs, lane) for lane in range(LANES)]

    def places(level: int) -> Column:
        return F.transform(f"{into}_pairs_{level}", lambda h: h.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + F.lit(level << PLACE_BITS).cast("long"))

    found = found.withColumn(into, F.concat(F.array(*lanes), _counted(F.concat(*map(places, range(LEVELS))))))
    return found.drop(paragraphs, *(f"{into}_pairs_{level}" for level in range(LEVELS)))


def add(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint after the paragraphs of another fingerprint have been inserted."""
    lanes = F.zip_with(F.slice(fingerprint, 1, LANES), F.slice(paragraphs, 1, LANES), lambda a, b: (a + b).bitwiseAND(F.lit(_MODULUS)))

    def summed(both: Column) -> Column:
        def entry(x: Column, k: Column) -> Column:
            after = F.get(both, k + 1)
            total = F.when(_place(x) == _place(after), _count(_count(x) + _count(after))).otherwise(_count(x))
            return F.when(_place(x).eqNullSafe(_place(F.get(both, k - 1))), 0).otherwise(x - _count(x) + total)

        return F.filter(F.transform(both, entry), lambda x: _count(x) > 0)

    return F.concat(lanes, _with(F.sort_array(F.concat(_entries(fingerprint), _entries(paragraphs))), summed))


def remove(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint after the paragraphs of another fingerprint have been deleted."""
    lanes = F.transform(F.slice(paragraphs, 1, LANES), lambda x: (F.lit(_MODULUS) - x + 1).bitwiseAND(F.lit(_MODULUS)))
    counts = F.transform(_entries(paragraphs), lambda x: x - _count(x) + _count(F.lit(_COUNT) - _count(x) + 1))
    return add(fingerprint, F.concat(lanes, counts))


def likeness(a: Column, b: Column) -> Column:
    """How much two texts share, 0 to 1, estimated from their fingerprints alone.

    It is the sum of the lesser counts of every place over the sum of the greater ones, so
    repeated word pairs count as often as they occur. The first level that isn't too full
    for both texts is used. Equal fingerprints give 1.
    """

    def at(fingerprint: Column, level: Column | int) -> Column:
        return F.filter(_entries(fingerprint), lambda x: F.shiftright(x, COUNT_BITS + PLACE_BITS) == level)

    def shared(both: Column) -> Column:
        # Of two entries for one place, the one with the lesser count comes first.
        lesser = F.transform(both, lambda x, k: F.when(_place(x) == _place(F.get(both, k + 1)), _count(x)).otherwise(0))
        total = lambda counts: F.aggregate(counts, F.lit(0).cast("long"), lambda s, n: s + n)
        return _with(total(lesser), lambda least: F.try_divide(least, total(F.transform(both, _count)) - least))

    level = F.lit(LEVELS - 1)
    for k in reversed(range(LEVELS - 1)):
        level = F.when(F.greatest(F.size(at(a, k)), F.size(at(b, k))) <= _FULL, k).otherwise(level)
    value = _with(level, lambda k: _with(F.sort_array(F.concat(at(a, k), at(b, k))), shared))
    return F.when(a == b, 1.0).otherwise(F.coalesce(value, F.lit(0.0)))


def hexadecimal(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame, id: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next higher integer id; the
    last row's next is the first. Rows without an id come first, and rows that share one
    are in the order of their columns.

    Rows are dealt to ranges of ids. The first row of each range also goes to the range
    before it, so no task sees more than its range.
    """
    spark = docs.sparkSession
    keyed = docs.withColumn("_key", F.coalesce(F.col(id).cast("long"), F.lit(-(1 << 63))))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = keyed.agg(F.percentile_approx("_key", [k / ranges for k in range(1, ranges)], 10 * ranges)).first()[0] or []
    bounds = F.array(*(F.lit(b).cast("long") for b in sorted(set(bounds)))) if bounds else F.array().cast("array<long>")
    dealt = keyed.withColumn("_range", F.size(F.filter(bounds, lambda b: b <= F.col("_key"))))
    # One row per range: bounded by the number of ranges.
    firsts = dealt.groupBy("_range").agg(F.min("_key").alias("_first")).collect()
    firsts = sorted((r["_range"], r["_first"]) for r in firsts)
    before = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    heads = spark.createDataFrame(before, "_first long, _before int")
    guests = dealt.join(F.broadcast(heads), F.col("_key") == F.col("_first")).withColumn("_range", F.col("_before")).drop("_first", "_before")
    both = dealt.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))
    order = Window.partitionBy("_range").orderBy("_guest", "_key", *columns)
    for column in columns:
        both = both.withColumn(f"next_{column}", F.lead(column).over(order))
    return both.where("NOT _guest").drop("_key", "_range", "_guest")


def fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced version of it, and tell how alike the
    document is to that version and to the next document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(with_fingerprint(docs, "text", "own"), "doc_id", ["text", "own"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    edited = with_fingerprint(paired.withColumn("edited", edited), "edited", "changed")
    return edited.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        hexadecimal(F.col("own")).alias("fingerprint"),
        hexadecimal(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
