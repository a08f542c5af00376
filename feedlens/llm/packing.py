"""Packing of tokenized examples into training sequences under several limits at once."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlens.llm.vectors import IS_SPACE, pieces, span_hashes, text_bytes

END_ID = 1
MAX_TOKENS, MAX_SEGMENTS = 2048, 64
POOL = 4000  # pieces that wait for a place at a time
FULL_ENOUGH = 0.99
_REMEMBERED_BYTES = 40 << 20
_TEXT_BYTES = 1 << 20  # text handled at a time
_AT_ONCE = 5000  # words encoded at a time; the tokenizer's own results are large


class WordEncoder:
    """Token ids of texts, by a byte-level BPE tokenizer that encodes each word once.

    Byte-level tokens never span the place where white space follows a word, so texts are
    cut there and the ids of each distinct piece are kept, up to a limit in bytes; beyond it,
    those that came only once go. They lie in arrays: all ids end to end, and the pieces'
    hashes in order with the number of each.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each worker its core
        self.tokenizer = Tokenizer.from_str(definition)
        self.known, self.number, self.again = np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, bool)
        self.until, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _size(self) -> int:
        return sum(x.nbytes for x in (self.known, self.number, self.again, self.until, self.ids))

    def _forget(self) -> None:
        """Keep the words that came again since this was last done, or none if they are too many."""
        kept = self.again[self.number]
        if 2 * kept.sum() > len(kept):
            kept[:] = False
        ids, until = self._ids_of(self.number[kept])
        self.known, self.ids, self.until = self.known[kept], ids, until
        self.number, self.again = np.arange(len(self.known), dtype=np.uint32), np.zeros(len(self.known), bool)

    def _ids_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words end to end, and where each word's begin and the last end."""
        begins = self.until[numbers]
        sizes = self.until[numbers.astype(np.int64) + 1] - begins
        until = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
        return self.ids[np.arange(until[-1]) + np.repeat(begins - until[:-1], sizes)], until

    def _learn(self, words: np.ndarray, texts: Iterator[str]) -> None:
        """Add words, given by their hashes in order, with the ids of their texts."""
        sizes, found = array("q"), array("I")
        while some := list(islice(texts, _AT_ONCE)):
            for encoded in self.tokenizer.encode_batch_fast(some, add_special_tokens=False):
                ids = encoded.ids
                sizes.append(len(ids))
                found.extend(ids)
        places = np.searchsorted(self.known, words)
        self.number = np.insert(self.number, places, np.arange(len(words), dtype=np.uint32) + np.uint32(len(self.known)))
        self.known = np.insert(self.known, places, words)
        self.again = np.append(self.again, np.zeros(len(words), bool))
        self.until = np.concatenate([self.until, self.until[-1] + np.cumsum(np.array(sizes, np.int64))])
        self.ids = np.concatenate([self.ids, np.array(found, np.uint32)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        if not len(data):
            return [np.zeros(0, np.uint32)] * (len(offsets) - 1)
        first = IS_SPACE[data]
        first[1:] &= data[:-1] > 32
        # White space beyond ASCII begins with one of these bytes; no cut right behind it.
        first[2:] &= data[:-2] != 0xC2
        first[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
        first[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        words, at, back = np.unique(span_hashes(data, starts), return_index=True, return_inverse=True)
        if self._size() > _REMEMBERED_BYTES:
            self._forget()
        places = np.searchsorted(self.known, words)
        old = np.searchsorted(self.known, words, "right") > places
        self.again[self.number[places[old]]] = True
        new = np.flatnonzero(~old)
        if len(new):
            self._learn(words[new], (data[starts[k] : ends[k]].tobytes().decode() for k in at[new].tolist()))
        ids, until = self._ids_of(self.number[np.searchsorted(self.known, words)][back])
        cut = until[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(cut[:-1], cut[1:])]


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> WordEncoder:
    """The encoder that a worker keeps, with the words it knows, for its next tasks."""
    return WordEncoder(definition)


def cuts(tokens: int, prompt: int, max_tokens: int, max_loss: int) -> Iterator[tuple[int, int]]:
    """Cut an example into pieces that each keep both limits; only what follows the first
    ``prompt`` tokens bears loss."""
    start = 0
    while start < tokens:
        end = min(tokens, start + max_tokens, max(start, prompt) + max_loss)
        yield start, end
        start = end


def fill(sizes: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Place items, one row of sizes each, into bins that keep every limit.

    One bin is open at a time. It takes the item whose sizes have the greatest dot product
    with what the bin has left, in shares of the limits and weighted by how scarce each
    limit is over all items, until nothing fits. Equal items go in the order given.
    """
    shares = sizes / limits
    scarce = shares.mean(axis=0) if len(shares) else shares
    waiting, columns = np.arange(len(sizes)), list(sizes.T)
    bins = []
    while len(waiting):
        left, chosen, free = limits.copy(), [], np.ones(len(waiting), bool)
        own = shares[waiting]
        while True:
            fits = free.copy()
            for column, most in zip(columns, left):
                fits &= column <= most
            value = np.where(fits, own @ (scarce * left / limits), -1.0)
            best = int(value.argmax())
            if value[best] < 0:
                break
            chosen.append(int(waiting[best]))
            left = left - sizes[waiting[best]]
            free[best] = False
        if not chosen:
            raise ValueError("an item exceeds a limit on its own")
        bins.append(chosen)
        waiting, columns = waiting[free], [column[free] for column in columns]
    return bins


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    id: str = "doc_id",
    text: str = "text",
    prompt: str | None = None,
    max_tokens: int = MAX_TOKENS,
    max_segments: int = MAX_SEGMENTS,
    max_loss: int = MAX_TOKENS,
) -> DataFrame:
    """Tokenize examples and place them in sequences of at most ``max_tokens`` tokens,
    ``max_segments`` pieces and ``max_loss`` loss-bearing tokens.

    An example is the tokens of ``prompt`` (no loss), those of ``text`` and an end token.
    Longer ones are cut; every token lies in exactly one piece. Returns per piece the id,
    ``start`` (the example's tokens before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    Each task packs its own rows from a pool of waiting pieces and hands sequences on as
    they fill up, so nothing is shuffled and memory doesn't grow with the input. A null or
    empty text is its end token; repeated rows are packed again each; an empty table gives
    no rows; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    limits = np.array([max_tokens, max_segments, max_loss], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(definition.value)
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []

        def settle(last: bool) -> list[tuple]:
            nonlocal waiting, sequence
            sizes = np.array([(len(ids), 1, loss) for _, _, ids, _, loss in waiting], np.int64).reshape(-1, 3)
            placed, kept = [], []
            for chosen in fill(sizes, limits):
                if not last and sizes[chosen, 0].sum() < FULL_ENOUGH * max_tokens and len(chosen) < max_segments:
                    kept += [waiting[k] for k in chosen]
                    continue
                offset = 0
                for k in chosen:
                    doc, start, ids, total, _ = waiting[k]
                    placed.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
            # What fills no sequence yet waits for more, unless the whole pool is like that.
            if len(kept) > POOL // 2:
                waiting = kept
                return placed + settle(True)
            waiting = kept
            return placed

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=pa.schema(fields))

        fields = None
        for piece in pieces(batches, size=_TEXT_BYTES):
            fields = fields or [pa.field("id", piece.schema.field("id").type)] + [
                pa.field(n, pa.binary() if n == "ids" else pa.int64()) for n in ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")
            ]
            heads = encoder.encode(*text_bytes(piece.column("prompt")))
            tails = encoder.encode(*text_bytes(piece.column("text")))
            for doc, head, tail in zip(piece.column("id").to_pylist(), heads, tails):
                ids = np.concatenate([head, tail, np.array([END_ID], np.uint32)])
                for start, end in cuts(len(ids), len(head), max_tokens, max_loss):
                    waiting.append((doc, start, ids[start:end], len(ids), end - max(start, min(len(head), end))))
                if len(waiting) >= POOL:
                    if rows := settle(False):
                        yield batch(rows)
        while waiting:
            yield batch(settle(True))

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), (F.col(prompt) if prompt else F.lit(None)).cast("string").alias("prompt"))
    packed = rows.mapInArrow(place, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id)


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2,048 tokens, with a checksum
    of its token ids. ``TOKENIZER_DIR`` names the folder of the tokenizer's definition."""
    packed = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
