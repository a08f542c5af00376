"""Removal of passages, as runs of lines, that an earlier document already has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.session import materialize

MIN_WORDS = 25
_END = -(1 << 63)  # ranks before every line: the text has ended


def _reach(words: Column, at: Column, least: int) -> Column:
    """Lines, from ``at`` on, until the run has ``least`` words; null if the text ends before.
    An empty line counts as one word, so at most ``least`` lines are looked at."""
    return F.aggregate(
        F.slice(words, at + 1, F.lit(least)),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines")),
        lambda run, w: F.when(run["words"] >= least, run).otherwise(F.struct((run["words"] + w).alias("words"), (run["lines"] + 1).alias("lines"))),
        lambda run: F.when(run["words"] >= least, run["lines"]),
    )


def _stretches(docs: DataFrame, id: str, text: str, min_words: int) -> DataFrame:
    """Stretches of neighbouring lines that all occur again somewhere: ``first_line``, the
    hashes of the ``lines`` and their ``words``. No repeated run reaches beyond one."""
    # The key is made before the lines are told apart, so that a text is hashed once, not per line.
    rows = docs.select(F.col(id).alias("id"), F.xxhash64(id, text).alias("key"), F.split(text, "\n").alias("lines"))
    # The plain posexplode would have Spark split every text twice more, to filter out nulls.
    lines = rows.select("id", "key", F.posexplode_outer("lines").alias("at", "line")).where("at IS NOT NULL")
    # No more words are told apart than a run needs.
    words = F.greatest(F.lit(1), F.size(F.split(F.trim("line"), r"\s+", min_words)))
    lines = materialize(lines.select("id", "key", "at", F.xxhash64("line").alias("line"), words.alias("words")), "repeated_lines")
    place = F.struct("key", "at")
    again = lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select("line")
    # Neighbours keep the same distance between line number and rank.
    rank = F.dense_rank().over(Window.partitionBy("id", "key").orderBy("at"))
    shared = lines.join(again, "line").withColumn("stretch", F.col("at") - rank)
    found = shared.groupBy("id", "key", "stretch").agg(F.sort_array(F.collect_set(F.struct("at", "line", "words"))).alias("found"), F.sum("words").alias("total"))
    return found.where(F.col("total") >= min_words).select("id", "key", F.col("found")[0]["at"].alias("first_line"), F.col("found.line").alias("lines"), F.col("found.words").alias("words"))


def _suffixes(stretches: DataFrame, min_words: int) -> DataFrame:
    """Every suffix of every stretch, read forward (``step`` 1) and backward (-1).

    ``rank`` is the first line's id. ``prefix`` has the ids of the first lines up to
    ``min_words`` words; it is null where the stretch ends before. Lines have other ids when
    read backward, so the two directions never match.
    """
    forward = stretches.select("key", "id", F.lit(1).alias("step"), F.col("first_line").alias("start"), "lines", "words")
    backward = stretches.select(
        "key", "id", F.lit(-1), F.col("first_line") + F.size("lines") - 1, F.reverse(F.transform("lines", lambda x: F.xxhash64(x))), F.reverse("words")
    )
    # A line that is long enough alone is a run in either direction: once is enough.
    alone = lambda w: (F.col("step") == -1) & (w >= min_words)
    reach = F.transform("words", lambda w, k: F.when(~alone(w), F.when(w >= min_words, 1).otherwise(_reach(F.col("words"), k, min_words))))
    both = forward.union(backward).withColumn("reach", reach)
    suffixes = F.transform("lines", lambda line, k: F.struct(k.alias("at"), line.alias("rank"), F.slice("lines", k + 1, F.get("reach", k)).alias("prefix")))
    return both.select("key", "id", "step", "start", F.inline(suffixes))


def _ranges(df: DataFrame, *order: str) -> DataFrame:
    """Sort rows over the cluster: numbered ranges of them, written once."""
    return materialize(df.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "repeated_lines")


def _before(ranged: DataFrame, total: Column) -> DataFrame:
    """A total over all earlier ranges, for each range: a short table."""
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(total.alias("total"))
    return F.broadcast(totals.select("range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))


def _doubled(ranks: DataFrame, lines: int) -> DataFrame:
    """Ranks of all suffixes by twice as many ``lines``: those of the pairs made of a
    suffix's rank and that of the suffix which starts where its lines end."""
    stretch = Window.partitionBy("key", "step", "start").orderBy("at")
    pairs = ranks.withColumn("next", F.coalesce(F.lead("rank", lines).over(stretch), F.lit(_END)))
    distinct = _ranges(pairs.select("rank", "next").distinct(), "rank", "next")
    place = F.row_number().over(Window.partitionBy("range").orderBy("rank", "next"))
    numbered = distinct.withColumn("place", place).join(_before(distinct, F.count("*")), "range")
    numbered = numbered.select("rank", "next", (F.col("place") + F.col("before")).alias("number"))
    return materialize(pairs.join(numbered.hint("merge"), ["rank", "next"]).select("key", "step", "start", "at", F.col("number").alias("rank")), "repeated_lines")


def _intervals(suffixes: DataFrame) -> DataFrame:
    """Where each rank's run of lines occurs first: ``rank`` and ``first``, for runs that
    occur again.

    In the order of ranks, suffixes that begin with the same run are neighbours whose longest
    common prefix is at least as long as the run. A shorter one opens the next interval.
    """
    entries = suffixes.groupBy("rank").agg(F.any_value("prefix").alias("prefix"), F.min("place").alias("first"), F.max("place").alias("last"))
    ranged = _ranges(entries, "rank")
    ends = ranged.groupBy("range").agg(F.max_by("prefix", "rank").alias("end"))
    ends = ends.select("range", F.lag("end").over(Window.orderBy("range")).alias("end"))
    order = Window.partitionBy("range").orderBy("rank")
    previous = F.coalesce(F.lag("prefix").over(order), "end")
    same = F.zip_with("prefix", "previous", lambda a, b: a.eqNullSafe(b))
    common = F.when(F.array_contains(same, False), F.array_position(same, False) - 1).otherwise(F.size(same))
    compared = ranged.join(F.broadcast(ends), "range").withColumn("previous", previous)
    opens = F.when(F.col("previous").isNull() | (common < F.size("prefix")), 1).otherwise(0)
    compared = materialize(compared.select("range", "rank", "first", "last", opens.alias("opens")), "repeated_lines")
    upto = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    numbered = compared.withColumn("upto", upto).join(_before(compared, F.sum("opens")), "range").withColumn("interval", F.col("upto") + F.col("before"))
    whole = numbered.groupBy("interval").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first <> last")
    return numbered.select("rank", "interval").join(whole.select("interval", "first").hint("merge"), "interval").select("rank", "first")


def repeated_runs(docs: DataFrame, id: str, text: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines that belong to later copies of repeated runs: ``key`` (a hash of id and text)
    and ``lines``, the sorted line numbers from 0.

    Every repeated run of at least ``min_words`` words is the union of the shortest such
    runs that start, or end, at one of its lines. They are the intervals of a suffix array
    over line ids, read in both directions. The array is sorted by prefix doubling: each
    round sorts pairs of ranks over the cluster, until the longest of those runs is covered.
    """
    suffixes = materialize(_suffixes(_stretches(docs, id, text, min_words), min_words), "repeated_lines")
    longest = suffixes.agg(F.max(F.size("prefix"))).first()[0] or 0
    ranks, lines = suffixes.select("key", "step", "start", "at", "rank"), 1
    while lines < longest:
        ranks, lines = _doubled(ranks, lines), 2 * lines
    place = F.struct("id", "key", (F.col("start") + F.col("step") * F.col("at")).alias("line"))
    runs = suffixes.where("prefix IS NOT NULL").select("key", "step", "start", "at", place.alias("place"), "prefix")
    ranked = materialize(runs.join(ranks.hint("merge"), ["key", "step", "start", "at"]).select("key", "step", "place", "prefix", "rank"), "repeated_lines")
    later = ranked.join(_intervals(ranked).hint("merge"), "rank").where(F.col("place") > F.col("first"))
    line = F.col("place.line")
    covered = later.select("key", F.explode(F.sequence(line, line + F.col("step") * (F.size("prefix") - 1), F.col("step"))).alias("line"))
    return covered.groupBy("key").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every line that belongs to a run of lines, ``min_words`` words or longer, which
    already occurs in a document with a smaller id or earlier in the same document.

    Returns all rows and columns, with the text that is left, plus ``lines_removed``. Runs
    are judged on the input, not on what is left; lines match exactly. Shorter runs, such as
    licence lines, stay wherever they are. Null and empty texts stay as they are, and a null
    id counts as the smallest. Rows equal in id and text get equal answers. A column called
    ``lines_removed`` is replaced.
    """
    rows = docs.drop("lines_removed")
    keyed = rows.select(F.struct("*").alias("row"), F.xxhash64(id, text).alias("key"))
    # The texts are shuffled to their removed lines whatever the size of either.
    joined = keyed.join(repeated_runs(docs, id, text, min_words).hint("merge"), "key", "left")
    own = F.col("row").getField(text)
    cut = F.array(F.struct(F.split(own, "\n").alias("all"), F.col("lines").alias("gone")))
    # Bound to a name, so that a text is split once and not once for each line.
    stays = lambda r: F.array_except(F.sequence(F.lit(0), F.size(r["all"]) - 1), r["gone"])
    kept = F.transform(cut, lambda r: F.array_join(F.transform(stays(r), lambda k: F.get(r["all"], k)), "\n"))[0]
    columns = [F.when(F.col("lines").isNull(), own).otherwise(kept).alias(c) if c == text else F.col("row").getField(c).alias(c) for c in rows.columns]
    return joined.select(*columns, F.coalesce(F.size("lines"), F.lit(0)).alias("lines_removed"))


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_repeated_lines(docs).select("doc_id", "lines_removed", "text")
