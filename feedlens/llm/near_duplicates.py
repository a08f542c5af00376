"""Near-duplicate documents: b-bit MinHash candidates confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.vectors import mix, pieces, text_bytes, word_hashes
from feedlens.session import materialize

SHINGLE_WORDS = 5
BANDS, ROWS = 40, 5  # a pair of similarity 0.75 shares no band with probability 2e-5
_MINIMA = BANDS * ROWS
_WORDS64 = 4  # longs that hold one bit of every minimum
# Four standard errors of the estimate, even where unequal minima never agree by chance: that
# depends on few shingles, as the low bits of a minimum follow from those of its shingle.
_ESTIMATE_MARGIN = 0.25
_ESTIMATE_FROM = 64  # smaller sets are compared in full at once, which is cheap
_HUB_ROUNDS = 1
# Blocks of a crowd that are compared at once, and how many shingles at a time.
_BLOCK_MEMBERS, _BLOCK_SHINGLES, _COLUMNS = 1024, 1 << 20, 2048

_rng = np.random.default_rng(977)
_ODD = _rng.integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_A = (_rng.integers(1, 1 << 31, _MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_B = _rng.integers(0, 1 << 32, _MINIMA, dtype=np.uint32)[:, None]


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each row's distinct shingles as sorted hashes. Fewer words than a shingle make one
    shingle of their whole sequence; no words make an empty set."""
    hashes, rows = word_hashes(*text_bytes(texts))
    count = max(0, len(hashes) - words + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(words):
        runs += hashes[k : k + count] * _ODD[k]
    runs = mix(runs)
    for start, end in zip(rows[:-1], rows[1:]):
        if end - start >= words:
            yield np.unique(runs[start : end - words + 1])
        elif end > start:
            whole = (hashes[start:end] * _ODD[: end - start]).sum(dtype=np.uint64, keepdims=True)
            yield mix(whole + _ODD[32 + end - start])
        else:
            yield hashes[:0]


def set_node(shingles: np.ndarray) -> int:
    """One 64-bit identifier for a whole set."""
    total = mix(shingles).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the random permutations."""
    low = np.full(_MINIMA, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(values), 2048):
        np.minimum(low, (values[None, k : k + 2048] * _A + _B).min(axis=1), out=low)
    return low


def pack(low: np.ndarray) -> np.ndarray:
    """The two low bits of every minimum, one bit plane after the other, as longs."""
    planes = np.zeros((2, _WORDS64 * 64), np.uint8)
    planes[0, :_MINIMA] = low & 1
    planes[1, :_MINIMA] = low >> 1 & 1
    return np.packbits(planes, axis=1).reshape(-1).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    odd = _ODD[:ROWS]
    for piece in pieces(batches):
        sizes, nodes, packed, bands = [], [], [], []
        for shingles in shingle_sets(piece.column("text")):
            sizes.append(len(shingles))
            nodes.append(set_node(shingles))
            if not len(shingles):
                packed.append(None)
                bands.append(None)
                continue
            low = minima(shingles)
            packed.append(pack(low))
            keys = (low.reshape(BANDS, ROWS) * odd).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _ODD[40]
            bands.append(mix(keys).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [piece.column("id"), piece.column("key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(packed, pa.list_(pa.int64())), pa.array(bands, pa.list_(pa.int64()))],
            ["id", "key", "n_shingles", "node", "packed", "bands"],
        )


def _hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches):
        sets = list(shingle_sets(piece.column("text")))
        nodes = pa.array([set_node(s) for s in sets], pa.int64())
        yield pa.RecordBatch.from_arrays([nodes, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity estimated from two packed signatures. Two unequal minima agree in their
    two low bits by chance once in four, which the estimate takes back out."""
    differing = sum(
        (F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k]).bitwiseOR(F.col(a)[k + _WORDS64].bitwiseXOR(F.col(b)[k + _WORDS64]))) for k in range(_WORDS64)),
        F.lit(0),
    )
    return 1 - differing / F.lit(_MINIMA * 0.75)


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two candidates can be similar enough. They have at most the lesser number of
    known shingles in common, which is a strict bound; the estimate rules out more large sets."""
    bound = F.least(f"known{a}", f"known{b}") * (100 + percent) >= (F.col(f"size{a}") + F.col(f"size{b}")) * percent
    small = F.least(f"size{a}", f"size{b}") < _ESTIMATE_FROM
    return bound & (small | (estimated_similarity(f"packed{a}", f"packed{b}") >= percent / 100 - _ESTIMATE_MARGIN))


def _described(candidates: DataFrame, side: str) -> DataFrame:
    return candidates.select(F.col("node").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("size", "known", "packed")])


def _confirmed(pairs: DataFrame, candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(_described(candidates, side), side)
    pairs = pairs.where(_may_link("_a", "_b", percent)).select("a", "b")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
        .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent)
        .select("a", "b")
    )


def _open_bands(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Members of the bands that the links don't connect yet, with their labels."""
    labels = connected_components(links)
    labelled = shared.join(labels, "node", "left").select("band", "node", F.coalesce("component", "node").alias("label"))
    apart = labelled.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("band")
    return materialize(labelled.join(apart, "band"), "near_duplicates")


def _connecting(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Places of the fewest pairs of labels that connect what all of them connect."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    kept = []
    for k, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        x, y = top(x), top(y)
        if x != y:
            root[x] = y
            kept.append(k)
    return kept


def _links_between_blocks(open_rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of open bands that have different labels.

    Members that bands connect form a crowd, which is dealt into blocks of bounded size. Each
    task compares two blocks by their shared shingles and returns only as many links as it
    takes to connect labels, so neither pairs nor a whole crowd are ever gathered.
    """
    least = open_rows.groupBy("band").agg(F.min("node").alias("b"))
    edges = open_rows.join(least, "band").where("node <> b").select(F.col("node").alias("a"), "b").distinct()
    crowds = connected_components(edges).withColumnRenamed("component", "crowd")
    members = materialize(open_rows.select("node", "label").distinct().join(crowds, "node").join(sets, "node"), "near_duplicates")
    blocks = F.greatest(F.ceil(F.count("*") / _BLOCK_MEMBERS), F.ceil(F.sum(F.size("shingles")) / _BLOCK_SHINGLES)).cast("int")
    dealt = members.join(members.groupBy("crowd").agg(blocks.alias("blocks")), "crowd").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = dealt.select("crowd", "node", "label", "shingles", "own", other.alias("other"))
    cells = cells.select("crowd", "node", "label", "shingles", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        node, label, own = (table.column(c).to_numpy() for c in ("node", "label", "own"))
        lists = table.column("shingles").combine_chunks()
        size = lists.value_lengths().to_numpy().astype(np.int64)
        row = np.repeat(np.arange(len(size)), size)
        _, column, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # What only one member has is in no intersection.
        again = times > 1
        row, column = row[again[column]], (np.cumsum(again) - 1)[column[again[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        a, b = (np.flatnonzero(own == table.column(c)[0].as_py()) for c in ("low", "high"))
        common = np.zeros((len(a), len(b)), np.float32)
        for start in range(0, int(again.sum()), _COLUMNS):
            at = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
            has = np.zeros((len(size), _COLUMNS), np.float32)
            has[row[at], column[at] - start] = 1
            common += has[a] @ has[b].T
        total = size[a][:, None] + size[b]
        i, j = np.nonzero((common * 100 >= (total - common) * percent) & (label[a][:, None] != label[b]))
        kept = _connecting(label[a[i]], label[b[j]])
        return pa.table({"a": node[a[i[kept]]], "b": node[b[j[kept]]]})

    return cells.groupBy("crowd", "low", "high").applyInArrow(compare, "a long, b long")


def _grouped(docs: DataFrame, id: str, text: str, percent: int) -> DataFrame:
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.xxhash64(id, text).alias("key"))
    kind = docs.schema[id].dataType.simpleString()
    signed_rows = materialize(
        rows.mapInArrow(_sign, f"id {kind}, key long, n_shingles long, node long, packed array<long>, bands array<long>"), "near_duplicates"
    )
    nodes = materialize(
        signed_rows.where("n_shingles > 0").groupBy("node").agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("size"), F.first("packed").alias("packed"), F.first("bands").alias("bands")),
        "near_duplicates",
    )
    banded = nodes.select("node", F.explode("bands").alias("band"))
    crowds = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    crowded = materialize(banded.join(crowds, "band"), "near_duplicates")

    # One document per candidate node is enough to build its set.
    wanted = crowded.select("node").distinct().join(nodes, "node").select(F.col("first_id").alias("of")).distinct()
    texts = rows.join(wanted, F.col("id").eqNullSafe(F.col("of")), "left_semi")
    hashed = texts.select("text").mapInArrow(_hash_sets, "node long, shingles array<long>")
    sets = materialize(hashed.dropDuplicates(["node"]), "near_duplicates")
    # A shingle that no other candidate has is in no intersection. Edited copies of one text
    # share most bands, yet many have too much of their own to be linked with anything.
    owners = sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"))
    alone = owners.where("n = 1").groupBy("node").agg(F.count("*").alias("alone"))
    known = nodes.join(sets.select("node"), "node").join(alone, "node", "left").withColumn("known", F.col("size") - F.coalesce("alone", F.lit(0)))
    candidates = materialize(known.where(F.col("known") * 100 >= F.col("size") * percent).select("node", "size", "known", "packed"), "near_duplicates")
    shared = materialize(crowded.join(candidates, "node", "left_semi"), "near_duplicates")

    # A text that many others were made from shares bands with most of them: the best hub.
    central = shared.groupBy("node").agg(F.sum("n").alias("degree")).select("node", F.struct("degree", "node").alias("rank"))
    ranked = shared.join(central, "node")
    hubs = ranked.groupBy("band").agg(F.max("rank").alias("hub"))
    nearest = ranked.join(hubs, "band").groupBy("node").agg(F.max("hub").alias("hub")).select(F.col("node").alias("a"), F.col("hub.node").alias("b"))

    links = materialize(_confirmed(nearest.where("a <> b"), candidates, sets, percent), "near_duplicates")
    for step in range(_HUB_ROUNDS):
        open_rows = _open_bands(shared, links)
        drawn = open_rows.groupBy("band").agg(F.min_by(F.struct("node", "label"), F.xxhash64("node", F.lit(step))).alias("hub"))
        pairs = open_rows.join(drawn, "band").where("label <> hub.label").select(F.col("node").alias("a"), F.col("hub.node").alias("b"))
        links = materialize(links.union(_confirmed(pairs.distinct(), candidates, sets, percent)), "near_duplicates")
    links = materialize(links.union(_links_between_blocks(_open_bands(shared, links), sets, percent)), "near_duplicates")

    grouped = nodes.join(connected_components(links), "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    answers = grouped.join(least, "component").select("node", "component", "component_id")
    result = signed_rows.select("id", "key", "n_shingles", "node").join(answers, "node", "left")
    linked = F.col("n_shingles") > 0
    component = F.when(linked, F.col("component_id")).otherwise(F.col("id"))
    group = F.when(linked, F.col("component")).otherwise(F.col("key"))
    return result.select("id", "key", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"), group.alias("group"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at
    least ``percent`` / 100, directly or through other documents.

    Returns per input row: the id, ``n_shingles``, ``component_id`` (the least id of the
    group) and ``kept`` (whether this is the id that stays). Documents with the same set
    are one node from the start. Nodes that share a band of MinHash values are candidates:
    each is compared with the most central one first, then with a drawn one of every band
    whose members are not connected yet. What is still apart is compared in full, block
    against block. Two risks remain: a pair of similarity 0.75 shares no band with
    probability 2 in 100,000, and 64-bit hashes stand for shingles and sets.

    A null or blank text has no shingles and stays on its own. A null id never names a
    group that has another id. Repeated rows get equal answers. Other columns are ignored;
    an empty table gives an empty result.
    """
    return _grouped(docs, id, text, percent).select(F.col("id").alias(id), "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """One row, with all its columns, of each group that ``near_duplicates`` finds: the one
    with the least id. Of rows that are equal in id and text, one stays."""
    chosen = _grouped(docs, id, text, percent).where("kept").groupBy("group").agg(F.min("key").alias("_key")).select("_key")
    return docs.withColumn("_key", F.xxhash64(id, text)).join(chosen, "_key").dropDuplicates(["_key"]).select(*docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole document table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
