"""Alignment of two tokenizers' tokens over the same texts, and how the corpus supports it."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.packing import WordEncoder
from feedlens.llm.sentence_pieces import BLANK, SEGMENT_CHARS, PieceEncoder, segments
from feedlens.llm.vectors import pieces, text_bytes
from feedlens.session import materialize

WITHIN, BETWEEN, CLOSES = 0, 1, 2
SEPARATORS = ",|;"


def match_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Match two ascending lists of token ends that share their last one.

    While tokens correspond one to one, the two positions keep their distance. Such a stretch
    is skipped by comparing runs of doubling length at this distance, then halving ones.
    Where it breaks, both lists are walked to their next common end and the distance is set
    anew. Returns what the walks found: the positions of each overlapping pair in ``a`` and
    ``b``, and those of the last tokens of each walked group. All else is one to one.
    """
    pair_a, pair_b, last_a, last_b = [], [], [], []
    i, shift, count = 0, 0, len(a)
    while i < count:
        step = 1
        while i < count and a[i : i + step] == b[i + shift : i + shift + step]:
            i += step
            step *= 2
        while step > 1:
            step //= 2
            if a[i : i + step] == b[i + shift : i + shift + step]:
                i += step
        if i >= count:
            break
        j = i + shift
        while a[i] != b[j]:
            pair_a.append(i)
            pair_b.append(j)
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        pair_a.append(i)
        pair_b.append(j)
        last_a.append(i)
        last_b.append(j)
        i += 1
        shift = j + 1 - i
    return pair_a, pair_b, last_a, last_b


def _closes(count: int, walked: list[int], last: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens correspond one to one, and which are the last of their group."""
    single = np.ones(count, bool)
    single[walked] = False
    closes = single.copy()
    closes[last] = True
    return single, closes


class Aligner:
    """Groups and overlapping pairs of two tokenizers' tokens, for texts that begin with a blank."""

    def __init__(self, definition: str, model: bytes):
        self.words, self.subwords = WordEncoder(definition), PieceEncoder(model)
        self.words.tokenizer.encode_special_tokens = True
        vocabulary = self.words.tokenizer.get_vocab()
        # Byte-level entries write a printable byte as its own character, others from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        first = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            first[k] = bytes(byte[c] for c in token)
        second = [b""] * self.subwords.library.get_piece_size()
        for piece, k in self.subwords.ids.items():
            second[k] = piece.replace(BLANK, " ").encode()
        for b, k in enumerate(self.subwords.bytes):
            second[k] = bytes([b])
        self.spelled = [pa.array(table, pa.large_binary()) for table in (first, second)]
        self.second = len(second)
        numbers = range(max(len(first), len(second)))
        self.written = pa.array([f"{k}{mark}" for k in numbers for mark in SEPARATORS], pa.large_string())

    def _tokens(self, texts: list[str]) -> tuple[list, list, np.ndarray]:
        """Both tokenizers' ids for each text, and whether both spell out exactly its bytes."""
        data, offsets = text_bytes(pa.array(texts, pa.large_string()))
        a, b = self.words.encode(data, offsets), self.subwords.encode([t[1:] for t in texts])
        same = np.ones(len(texts), bool)
        for ids, table in zip((a, b), self.spelled):
            joined, ends = text_bytes(table.take(pa.array(np.concatenate(ids).astype(np.int64))), pa.large_binary())
            if np.array_equal(joined, data):
                continue
            until = ends[np.cumsum([0, *map(len, ids)])]
            for k in range(len(texts)):
                same[k] &= np.array_equal(joined[until[k] : until[k + 1]], data[offsets[k] : offsets[k + 1]])
        return a, b, same

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text: counts of a's tokens, b's tokens and groups, and the groups written out.
        Per overlapping pair: the text and ``a's id * size of b's vocabulary + b's id``.
        A text that a tokenizer doesn't spell out exactly has counts of -1 and no groups."""
        a, b, same = self._tokens(texts)
        counts, written = np.full((len(texts), 3), -1), [""] * len(texts)
        kept = np.flatnonzero(same)
        if not len(kept):
            return counts, written, np.zeros(0, np.int64), np.zeros(0, np.int64)
        ids, ends, bounds = [], [], []
        for own, table in zip((a, b), self.spelled):
            own = [own[k] for k in kept]
            bounds.append(np.cumsum([0, *map(len, own)]))
            ids.append(np.concatenate(own).astype(np.int64))
            sizes = np.diff(np.frombuffer(table.buffers()[1], np.int64)[: len(table) + 1])
            ends.append(np.cumsum(sizes[ids[-1]]))
        pair_a, pair_b, last_a, last_b = match_ends(ends[0].tolist(), ends[1].tolist())
        single_a, closes_a = _closes(len(ids[0]), pair_a, last_a)
        single_b, closes_b = _closes(len(ids[1]), pair_b, last_b)

        # Each group is written as a's tokens, then b's.
        stop_a, stop_b = (np.flatnonzero(c) + 1 for c in (closes_a, closes_b))
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        line = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        line[np.arange(len(ids[0])) + np.append(0, stop_b)[group_a]] = ids[0] * 3 + np.where(closes_a, BETWEEN, WITHIN)
        line[np.arange(len(ids[1])) + stop_a[group_b]] = ids[1] * 3 + np.where(closes_b, CLOSES, WITHIN)
        characters, places = text_bytes(self.written.take(pa.array(line)))
        cuts = places[bounds[0] + bounds[1]]
        for k, start, end in zip(kept, cuts[:-1], cuts[1:]):
            written[k] = characters[start:end].tobytes().decode()
        groups = np.diff(np.append(0, np.cumsum(closes_a))[bounds[0]])
        counts[kept] = np.column_stack([np.diff(bounds[0]), np.diff(bounds[1]), groups])

        at_a = np.concatenate([np.flatnonzero(single_a), np.array(pair_a, np.int64)])
        at_b = np.concatenate([np.flatnonzero(single_b), np.array(pair_b, np.int64)])
        text = kept[np.searchsorted(bounds[0], at_a, "right") - 1]
        return counts, written, text, ids[0][at_a] * self.second + ids[1][at_b]


@lru_cache(maxsize=1)
def _worker_aligner(definition: str, model: bytes) -> Aligner:
    """The aligner that a worker keeps, with the words it knows, for its next tasks."""
    return Aligner(definition, model)


def _counted(rows: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of each row in order, and how often each occurs there."""
    order = np.lexsort((pairs, rows))
    rows, pairs = rows[order], pairs[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (pairs[1:] != pairs[:-1])
    starts = np.flatnonzero(new)
    return rows[starts], pairs[starts], np.add.reduceat(times[order], starts) if len(starts) else times


def _runs(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts, and parts of long ones, with a blank in front; a few characters at a time."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for part in segments(f" {text}" if text else ""):
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= SEGMENT_CHARS:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def alignments(docs: DataFrame, tokenizer_file: str, model_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align a byte-level tokenizer's tokens (a) with a merge vocabulary's pieces (b).

    Returns per row: the id, ``n_a``, ``n_b``, ``n_groups``, ``groups`` (ids of a, a bar, ids
    of b; groups end where tokens of both end), and the distinct overlapping ``pairs``
    (``a's id * size of b's vocabulary + b's id``) with their ``times``. ``block`` numbers the
    rows that were read together. A text that is null, empty or not spelled out exactly by
    both has no tokens. Repeated rows are aligned again each; an empty table gives no rows;
    other columns are ignored. Long texts are handled part by part.
    """
    context = docs.sparkSession.sparkContext
    files = context.broadcast((Path(tokenizer_file).read_text(encoding="utf-8"), Path(model_file).read_bytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(*files.value)
        block = TaskContext.get().partitionId() << 32
        for piece in pieces(batches):
            count = piece.num_rows
            totals, groups = np.zeros((count, 3), np.int64), [[] for _ in range(count)]
            exact = np.ones(count, bool)
            found = [(np.zeros(0, np.int64),) * 3]
            for rows, parts in _runs(piece.column("text").to_pylist()):
                counts, written, part, pairs = aligner.align(parts)
                rows = np.array(rows)
                exact[rows[counts[:, 0] < 0]] = False
                np.add.at(totals, rows, counts)
                for row, own in zip(rows, written):
                    groups[row].append(own)
                found.append(_counted(rows[part], pairs, np.ones(len(pairs), np.int64)))
            totals[~exact] = 0
            row, pairs, times = (np.concatenate(x) for x in zip(*found))
            row, pairs, times = _counted(*(x[exact[row]] for x in (row, pairs, times)))
            ends = pa.array(np.searchsorted(row, np.arange(count + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("id"),
                    pa.array(np.full(count, block)),
                    *(pa.array(np.ascontiguousarray(c)) for c in totals.T),
                    pa.array(["".join(own)[:-1] if good else "" for own, good in zip(groups, exact)], pa.string()),
                    pa.ListArray.from_arrays(ends, pa.array(pairs)),
                    pa.ListArray.from_arrays(ends, pa.array(times)),
                ],
                names=["id", "block", "n_a", "n_b", "n_groups", "groups", "pairs", "times"],
            )
            block += 1

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    columns = f"id {kind}, block long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"
    return rows.mapInArrow(run, columns)


def with_support(aligned: DataFrame, second: int) -> DataFrame:
    """How well the corpus supports each row's links between tokens.

    ``aligned`` is a stored result of :func:`alignments` (``groups`` may be gone) and
    ``second`` the size of b's vocabulary. A pair's count is how many links of the whole
    corpus hold it. Adds ``n_links``, ``n_best`` (links whose count no other pair with their
    b exceeds) and ``count_sum`` (the counts summed over links), and drops the pairs.

    Each block asks for the counts of its distinct pairs once, so neither a frequent pair nor
    a repeated text makes more rows than there are blocks.
    """
    own = aligned.select(F.col("block").alias("asking"), F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy("asking", F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    totals = own.groupBy("pair").agg(F.sum("n").alias("total"))
    most = F.max("total").over(Window.partitionBy(F.col("pair") % second))
    answers = own.select("asking", "pair").join(totals.withColumn("best", F.col("total") == most).hint("merge"), "pair")
    kept = [c for c in aligned.columns if c not in ("block", "pairs", "times", "groups")]

    def look_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
        pairs = counts.column("pair").to_numpy()
        order = np.argsort(pairs)
        lists = rows.column("pairs").combine_chunks()
        times = rows.column("times").combine_chunks().flatten().to_numpy()
        at = order[np.searchsorted(pairs[order], lists.flatten().to_numpy())]
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        sums = np.zeros((3, len(lists)), np.int64)
        for k, value in enumerate((1, counts.column("best").to_numpy()[at], counts.column("total").to_numpy()[at])):
            np.add.at(sums[k], row, times * value)
        table = rows.select(kept)
        for name, column in zip(("n_links", "n_best", "count_sum"), sums):
            table = table.append_column(name, pa.array(column))
        return table

    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept) + ", n_links long, n_best long, count_sum long"
    return aligned.drop("groups").groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(look_up, schema)


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, groups and links of each document between two vocabularies, with the links'
    support in the corpus. ``TOKENIZER_DIR`` names the folder of the vocabularies."""
    folder = os.environ["TOKENIZER_DIR"]
    model = f"{folder}/piece_bpe_32k.model"
    found = alignments(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = materialize(found.withColumn("groups_sha256", digest).drop("groups"), "token_alignment")
    second = PieceEncoder(Path(model).read_bytes()).library.get_piece_size()
    return with_support(stored, second).select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
