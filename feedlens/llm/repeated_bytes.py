"""Removal of byte strings that an earlier document has, found through q-gram buckets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.vectors import gram_hashes, mix, sequence_hashes, text_bytes

LENGTH = 50
Q = 18
BLOCK_BYTES = 1 << 22
_NO_ID = -(1 << 63)
_ODD = np.uint64(0xD6E8FEB86659FD93)
# What a bucket knows about a string: an earlier document has it; or others are like it in
# part, so that its suffixes have to be told apart further.
EARLIER, REFINE = 1, 2
BUCKETS, RUNS, STRINGS = range(3)  # what is compared over all blocks, one after the other


class Block:
    """The 50-byte strings of a few documents, in q-gram buckets.

    Each string lies in the bucket of its least q-gram; neighbouring strings that share it
    form one run. A string is named by the q-grams at three offsets, a run by its strings.
    """

    def __init__(self, table: pa.Table):
        order = np.argsort(table.column("id").fill_null(_NO_ID).to_numpy(), kind="stable")
        self.table = table.take(pa.array(order))
        self.ids = self.table.column("id").fill_null(_NO_ID).to_numpy()
        self.data, self.offsets = text_bytes(self.table.column("text").combine_chunks())
        of = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.offsets))
        count = max(0, len(self.data) - LENGTH + 1)
        self.starts = self.ends = self.rows = np.zeros(0, np.int64)
        self.bucket = self.content = self.strings = np.zeros(0, np.uint64)
        if not count:
            return
        shallow = gram_hashes(self.data, Q)
        # 50 bytes are the q-grams at offsets 0, 16 and 32.
        self.strings = mix((shallow[:count] * _ODD + shallow[16 : 16 + count]) * _ODD + shallow[LENGTH - Q : LENGTH - Q + count])
        least, span, wanted = shallow, 1, LENGTH - Q + 1
        while span < wanted:
            step = min(span, wanted - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        whole = of[:count] == of[LENGTH - 1 :]
        fresh = np.ones(count, bool)
        fresh[1:] = (least[1:] != least[:-1]) | (of[1:count] != of[: count - 1]) | (whole[1:] != whole[:-1])
        starts = np.flatnonzero(fresh)
        ends = np.append(starts[1:], count)
        content = sequence_hashes(self.strings, starts)
        keep = whole[starts]
        self.starts, self.ends, self.rows = starts[keep], ends[keep], of[starts[keep]]
        self.bucket = least[self.starts]
        self.content = mix(content[keep] * _ODD + self.bucket)

    def later_copy(self, first: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Whether a row comes after the block's first row with the same string."""
        return self.ids[first] < self.ids[rows]

    def shared(self, answers: pa.Table, buckets: int) -> np.ndarray:
        """Whether each run's bucket occurs in other blocks too."""
        names, back = np.unique(self.bucket, return_inverse=True)
        return _in_order(names, names, _answers(answers, BUCKETS), buckets)[back] > 0

    def distinct_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.unique(self.content, return_index=True, return_inverse=True)

    def refined(self, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs that an earlier document has whole; the strings of those to refine, and
        whether other blocks may have them."""
        shared = self.shared(answers, buckets)
        found, first, back = self.distinct_runs()
        abroad, flags = shared[first], np.zeros(len(found), np.uint8)
        flags[abroad] = _in_order(self.bucket[first][abroad], found[abroad], _answers(answers, RUNS), buckets)
        # Buckets that no other block has are refined if their own runs differ.
        _, own, sizes = np.unique(self.bucket[first], return_inverse=True, return_counts=True)
        flags[~abroad & (sizes[own] > 1)] = REFINE
        flags = flags[back]
        known = self.later_copy(self.rows[first][back], self.rows) | (flags & EARLIER > 0)
        open_runs = np.flatnonzero(~known & (flags & REFINE > 0))
        sizes = self.ends[open_runs] - self.starts[open_runs]
        until = np.cumsum(sizes)
        at = np.arange(sizes.sum()) - np.repeat(until - sizes, sizes) + np.repeat(self.starts[open_runs], sizes)
        return known, at, np.repeat(shared[open_runs], sizes)

    def row_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, at, "right") - 1


def _dealt(bucket: np.ndarray, names: np.ndarray, buckets: int) -> list[np.ndarray]:
    """Places of the names in each part, in the order in which they are sent and answered."""
    part = (bucket % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((names, bucket, part))
    return np.split(order, np.searchsorted(part[order], np.arange(1, buckets)))


def _in_order(bucket: np.ndarray, names: np.ndarray, answers: dict[int, np.ndarray], buckets: int) -> np.ndarray:
    flags = np.zeros(len(names), np.uint8)
    for part, places in enumerate(_dealt(bucket, names, buckets)):
        if len(places):
            flags[places] = answers[part]
    return flags


_QUESTION = "part int, block long, bucket binary, name binary, row binary, ids binary"
_ANSWER = "block long, level int, part int, flags binary"


def _questions(block: int, bucket: np.ndarray, names: np.ndarray, rows: np.ndarray, ids: np.ndarray, buckets: int) -> pa.Table:
    parts = [(k, p) for k, p in enumerate(_dealt(bucket, names, buckets)) if len(p)]
    few = [np.unique(rows[p], return_inverse=True) for _, p in parts]
    return pa.table(
        {
            "part": pa.array([k for k, _ in parts], pa.int32()),
            "block": pa.array([block] * len(parts), pa.int64()),
            "bucket": pa.array([bucket[p].tobytes() if bucket is not names else b"" for _, p in parts], pa.binary()),
            "name": pa.array([names[p].tobytes() for _, p in parts], pa.binary()),
            "row": pa.array([back.astype(np.uint16 if len(own) < 1 << 16 else np.uint32).tobytes() for own, back in few], pa.binary()),
            "ids": pa.array([ids[own].tobytes() for own, _ in few], pa.binary()),
        }
    )


def _elsewhere(table: pa.Table) -> pa.Table:
    """Which buckets of one part occur in more than one block."""
    names = [np.frombuffer(b, np.uint64) for b in table.column("name").to_pylist()]
    _, back, counts = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
    flags = np.split((counts[back] > 1).astype(np.uint8), np.cumsum([len(n) for n in names])[:-1])
    level = pa.array([BUCKETS] * len(names), pa.int32())
    return pa.table({"block": table.column("block"), "level": level, "part": table.column("part"), "flags": pa.array([f.tobytes() for f in flags], pa.binary())})


def _answer(level: int):
    """Compare the strings of one part over all blocks."""

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        names = [np.frombuffer(r["name"], np.uint64) for r in rows]
        bucket = np.concatenate([np.frombuffer(r["bucket"] or r["name"], np.uint64) for r in rows])
        owners = []
        for r, own in zip(rows, names):
            ids = np.frombuffer(r["ids"], np.int64)
            owners.append(ids[np.frombuffer(r["row"], np.uint16 if len(r["row"]) == 2 * len(own) else np.uint32)])
        owner, name = np.concatenate(owners), np.concatenate(names)
        order = np.lexsort((owner, name, bucket))
        fresh = np.ones(len(order), bool)
        fresh[1:] = name[order][1:] != name[order][:-1]
        group = np.cumsum(fresh) - 1
        flags = np.zeros(len(order), np.uint8)
        flags[order] = (owner[order][fresh][group] < owner[order]) * np.uint8(EARLIER)
        # A bucket whose strings are all equal needs no refinement.
        deeper = np.ones(len(order), bool)
        deeper[1:] = bucket[order][1:] != bucket[order][:-1]
        own = np.cumsum(deeper) - 1
        several = np.bincount(own, fresh) > 1
        flags[order] |= several[own] * np.uint8(REFINE)
        cuts = np.cumsum([len(n) for n in names])[:-1]
        return pa.table(
            {
                "block": table.column("block"),
                "level": pa.array([level] * len(rows), pa.int32()),
                "part": table.column("part"),
                "flags": pa.array([f.tobytes() for f in np.split(flags, cuts)], pa.binary()),
            }
        )

    return answer


def _answers(table: pa.Table, level: int) -> dict[int, np.ndarray]:
    return {r["part"]: np.frombuffer(r["flags"], np.uint8) for r in table.to_pylist() if r["level"] == level}


def drop_repeated_bytes(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut out of every text the bytes that lie in a 50-byte string which also starts in a
    document with a smaller integer id.

    Texts are UTF-8 bytes; strings are judged on the input and never cross documents.
    Returns per row the id, ``n_bytes``, ``spans`` (the removed stretches as ``start`` and
    ``end`` bytes) and ``kept`` (the bytes that are left, which may cut a character). Nulls
    and texts of under 50 bytes keep all they have. Rows with the same id never match each
    other, and a null id counts as the smallest.

    Documents form blocks of a few megabytes. A block first asks which of its distinct
    buckets other blocks have, so what occurs once goes no further. Runs in shared buckets are
    compared next, each once for a block, whatever number of its documents have it. Only runs
    that differ within a shared bucket are compared string by string.
    """
    rows = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = total // BLOCK_BYTES + 1, total // (4 * BLOCK_BYTES) + 4
    grouped = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))

    def ask_buckets(key: tuple, table: pa.Table) -> pa.Table:
        names = np.unique(Block(table).bucket)
        parts = [(k, names[p]) for k, p in enumerate(_dealt(names, names, buckets)) if len(p)]
        return pa.table(
            {
                "part": pa.array([k for k, _ in parts], pa.int32()),
                "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
                "name": pa.array([own.tobytes() for _, own in parts], pa.binary()),
            }
        )

    def ask_runs(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        names, first, _ = block.distinct_runs()
        abroad = block.shared(answers, buckets)[first]
        names, first = names[abroad], first[abroad]
        return _questions(key[0].as_py(), block.bucket[first], names, block.rows[first], block.ids, buckets)

    def ask_strings(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        _, at, abroad = block.refined(answers, buckets)
        names, first = np.unique(block.strings[at[abroad]], return_index=True)
        return _questions(key[0].as_py(), names, names, block.row_of(at[abroad][first]), block.ids, buckets)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table)
        known, at, abroad = block.refined(answers, buckets)
        names, first, back = np.unique(block.strings[at], return_index=True, return_inverse=True)
        asked, flags = abroad[first], np.zeros(len(names), np.uint8)
        flags[asked] = _in_order(names[asked], names[asked], _answers(answers, STRINGS), buckets)
        flags = flags[back]
        rows_at = block.row_of(at)
        again = at[block.later_copy(rows_at[first][back], rows_at) | (flags & EARLIER > 0)]
        change = np.zeros(len(block.data) + 1, np.int64)
        np.add.at(change, block.starts[known], 1)
        np.add.at(change, block.ends[known] - 1 + LENGTH, -1)
        np.add.at(change, again, 1)
        np.add.at(change, again + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        spans, kept = [], []
        for a, b in zip(block.offsets[:-1], block.offsets[1:]):
            own = np.concatenate([[False], gone[a:b], [False]])
            edges = np.flatnonzero(own[1:] != own[:-1])
            spans.append([{"start": s, "end": e} for s, e in edges.reshape(-1, 2).tolist()])
            kept.append(block.data[a:b][~gone[a:b]].tobytes())
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table(
            {"id": block.table.column("id"), "n_bytes": pa.array(np.diff(block.offsets)), "spans": pa.array(spans, pa.list_(span)), "kept": pa.array(kept, pa.binary())}
        )

    by_block = grouped.groupBy("block")
    answers = by_block.applyInArrow(ask_buckets, "part int, block long, name binary").groupBy("part").applyInArrow(_elsewhere, _ANSWER)
    for ask, level in ((ask_runs, RUNS), (ask_strings, STRINGS)):
        questions = by_block.cogroup(answers.groupBy("block")).applyInArrow(ask, _QUESTION)
        answers = answers.union(questions.groupBy("part").applyInArrow(_answer(level), _ANSWER))
    result = by_block.cogroup(answers.groupBy("block")).applyInArrow(cut, "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return result.withColumnRenamed("id", id)


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the strings that earlier documents have."""
    found = drop_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
