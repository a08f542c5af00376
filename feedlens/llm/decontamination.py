"""Benchmark items inside documents, found by shared q-grams and banded alignment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.vectors import pieces, text_bytes

Q = 8
MAX_EDITS = 0.1  # of an item's letters and digits
SHORTEST = 20  # letters and digits; a shorter item can't be told from chance
PART = 50  # letters and digits of an item that count as a leak without the rest, about ten words
PART_EDITS = 0.04  # of a part's letters and digits
BLOCK_BYTES = 1 << 22  # benchmark text that is searched for in one pass

# Only letters, digits and what lies beyond ASCII count; A-Z become small.
_COUNTS = np.zeros(256, bool)
_COUNTS[48:58] = _COUNTS[65:91] = _COUNTS[97:123] = _COUNTS[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


def grams(letters: np.ndarray) -> np.ndarray:
    """Every run of 8 bytes as one integer."""
    code = letters.astype(np.uint64)
    for n in (1, 2, 4):
        code = code[:-n] | code[n:] << np.uint64(8 * n)
    return code


def least_edits(item: np.ndarray, region: np.ndarray, band: int) -> tuple[int, int]:
    """The fewest edits that turn the item into a part of the region that begins within its
    first ``band`` places, and where that part ends. Only cells within the band of diagonals
    are filled."""
    width = band + 1
    padded = np.concatenate([region, np.zeros(max(0, len(item) + width - len(region)), np.uint8)])
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for k, letter in enumerate(item):
        match = row + (padded[k : k + width] != letter)
        skip = np.append(row[1:], len(item)) + 1
        row = np.minimum(match, skip)
        row = np.minimum.accumulate(row - steps) + steps
    best = int(row.argmin())
    return int(row[best]), min(best + len(item), len(region))


def item_letters(text: str) -> np.ndarray:
    """The letters and digits of an item, small."""
    data, _ = text_bytes(pa.array([text], pa.string()))
    return _LOWER[data[_COUNTS[data]]]


class ItemIndex:
    """The q-grams of a block of benchmark items, for searching texts of any length.

    Items of more than ``PART`` letters and digits are also searched for in parts of that size
    that overlap by half, so a text that holds half as much again of an item holds a part.
    """

    def __init__(self, items: list[tuple[object, str]], shortest: int = SHORTEST):
        self.ids, self.letters, owners, whole = [], [], [], []
        for item, text in items:
            letters = item_letters(text)
            if len(letters) < max(Q, shortest):
                continue
            starts = {*range(0, len(letters) - PART, PART // 2), len(letters) - PART} if len(letters) > PART else ()
            self.letters += [letters, *(letters[k : k + PART] for k in sorted(starts))]
            owners += [len(self.ids)] * (1 + len(starts))
            whole += [True, *[False] * len(starts)]
            self.ids.append(item)
        self.owner, self.whole = np.array(owners, np.int64), np.array(whole, bool)
        sizes = np.array([len(x) for x in self.letters], np.int64)
        self.edits = np.minimum((sizes * np.where(self.whole, MAX_EDITS, PART_EDITS)).astype(np.int64), (sizes - Q) // Q)
        # The q-gram lemma: one edit destroys at most q of an item's q-grams.
        self.needed = sizes - Q + 1 - Q * self.edits
        codes = [grams(x) for x in self.letters]
        flat = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.codes = flat[order]
        self.item = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.offset = np.concatenate([np.arange(len(c)) for c in codes])[order] if codes else order
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.codes * _SPREAD >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, bool, int, int, int]]:
        """(row, item number, whether whole, edits, first byte, last byte + 1) of each item that
        a row holds, or of the best part of it."""
        at = np.flatnonzero(_COUNTS[data])
        letters = _LOWER[data[at]]
        if len(letters) < Q or not self.ids:
            return []
        code = grams(letters)
        hits = np.flatnonzero(self.filter[code * _SPREAD >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(self.codes, code[hits]), np.searchsorted(self.codes, code[hits], "right")
        times = high - low
        places = np.repeat(hits, times)
        entries = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        item, diagonal = self.item[entries], places - self.offset[entries]
        # Bands overlap by half, so an alignment's diagonals always lie in one of them.
        width = self.edits[item] + 1
        span = len(letters) + max(map(len, self.letters))
        band = (diagonal + span) // width + 1
        keys = np.concatenate([item * (2 * span) + band, item * (2 * span) + band - 1])
        keys, counts = np.unique(keys, return_counts=True)
        wanted = counts >= self.needed[keys // (2 * span)]
        rows = np.searchsorted(at, offsets)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for key in keys[wanted]:
            k, band = int(key // (2 * span)), int(key % (2 * span))
            own, edits = self.letters[k], int(self.edits[k])
            first = (band - 1) * (edits + 1) - span - edits
            last = first + len(own) + 4 * edits + 2
            # The region may touch several short rows; an occurrence lies within one.
            touched = np.searchsorted(rows, [max(0, first), min(last, len(letters)) - 1], "right") - 1
            for row in range(int(touched[0]), int(touched[1]) + 1):
                start = max(first, int(rows[row]))
                region = letters[start : max(start, min(last, int(rows[row + 1])))]
                if len(region) + edits < len(own):
                    continue
                found, end = least_edits(own, region, 4 * edits + 2)
                if found <= edits and found < best.get((row, k), (edits + 1,))[0]:
                    _, back = least_edits(own[::-1], region[:end][::-1], 0 if not found else edits)
                    best[row, k] = (found, int(at[start + end - back]), int(at[start + end - 1]) + 1)
        held: dict[tuple[int, int], tuple[bool, int, int, int]] = {}
        for (row, k), (edits, a, b) in best.items():
            # Whole items come before parts, then those with fewer edits, then earlier ones.
            own = (not self.whole[k], edits, a - int(offsets[row]), b - int(offsets[row]))
            held[row, int(self.owner[k])] = min(own, held.get((row, int(self.owner[k])), own))
        return [(row, k, not part, *where) for (row, k), (part, *where) in sorted(held.items())]


def _indexes(benchmark: DataFrame, item: str, text: str, shortest: int) -> Iterator[Broadcast]:
    """The benchmark's items, in blocks of bounded size, each sent to the workers."""
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("text IS NOT NULL").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex([(r["item"], r["text"]) for r in own], shortest))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """Benchmark items that documents contain: whole, with at most a tenth of their letters
    and digits edited, or a part of 50 letters and digits with at most 2 of them edited. Any
    unchanged stretch of 75 holds such a part. Case, white space and punctuation don't count.

    Returns per document and item: the id, the item's id, ``whole``, ``edits`` and the bytes
    from ``start`` to ``end`` of its best occurrence, or of its best part if it isn't there
    whole. The benchmark is searched for in blocks of bounded size, each in one pass over the
    whole texts. Null and empty texts hold nothing. Items of under ``shortest`` letters and
    digits aren't searched for; ``short_items`` lists them. Repeated rows are each reported;
    empty tables give no rows.
    """
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind, item_kind = docs.schema[id].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()

    def one_pass(index: Broadcast) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches):
                found = index.value.search(*text_bytes(piece.column("text")))
                if found:
                    at, items, whole, *numbers = zip(*found)
                    columns = [piece.column("id").take(pa.array(at)), pa.array([index.value.ids[k] for k in items]), pa.array(map(bool, whole), pa.bool_())]
                    yield pa.RecordBatch.from_arrays(columns + [pa.array(n, pa.int64()) for n in numbers], ["id", "item", "whole", "edits", "start", "end"])

        return rows.mapInArrow(search, f"id {kind}, item {item_kind}, whole boolean, edits long, start long, end long")

    leaks = reduce(DataFrame.union, map(one_pass, _indexes(benchmark, item, item_text, shortest)))
    return leaks.withColumnsRenamed({"id": id, "item": item})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item or part of one as ``find_leaks``
    would report it. Rows are judged one by one, so ids don't matter."""
    for index in _indexes(benchmark, item, item_text, shortest):

        def clean(batches: Iterator[pa.RecordBatch], index: Broadcast = index) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, text):
                keep = np.ones(piece.num_rows, bool)
                keep[[found[0] for found in index.value.search(*text_bytes(piece.column(text)))]] = False
                yield piece.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def short_items(benchmark: DataFrame, item_text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """The benchmark's rows that are too short to be searched for, nulls included."""
    letters = F.udf(lambda text: len(item_letters(text)), "int")
    return benchmark.where(F.coalesce(letters(F.coalesce(item_text, F.lit(""))) < max(Q, shortest), F.lit(True)))


def leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document contains, and where."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
