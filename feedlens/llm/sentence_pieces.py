"""Subword ids of texts by a vocabulary of merges, and the texts that the ids stand for."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedlens.llm.vectors import pieces

BLANK = "▁"  # stands for a blank inside pieces
SEGMENT_CHARS = 1 << 19
_REMEMBERED_BYTES = 48 << 20
_ENTRY_BYTES = 250  # what a remembered word takes beside its characters and ids
_CUT = re.compile("[!-~](?= )")
_NEVER = float("inf")
_FEW = 40  # up to so many characters, searching a list is faster than keeping a heap
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"


def segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """Cut a long text in front of blanks that follow a visible character, where no token
    goes on, into parts of about ``size`` characters."""
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + size)
        end = cut.end() if cut else len(text)
        yield text[start:end]
        start = end


class PieceEncoder:
    """Ids of texts by repeated merging of adjacent symbols, the best-scored pair first.

    Pairs wait in an agenda ordered by score, then by place. A merge makes up to two new
    pairs; a pair whose symbols have changed meanwhile is passed over. Texts are cut where no
    piece of the vocabulary goes on: before blanks, around line ends, and between a letter and
    most marks. What comes back often is merged once. The library encodes every newly merged
    part too and must agree.
    """

    def __init__(self, model: bytes):
        self.library = own = SentencePieceProcessor(model_proto=model)
        ids = range(own.get_piece_size())
        special = [own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i) for i in ids]
        self.ids = {own.id_to_piece(i): i for i in ids if not special[i]}
        self.order = {piece: -own.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(own.is_byte, self.bytes)) or own.normalize("a  b ") != f"{BLANK}a{BLANK}{BLANK}b{BLANK}":
            raise ValueError("the vocabulary must have a piece for each byte, put a blank before a text and keep its blanks")
        if any(re.search(f"[^{BLANK}]{BLANK}|\n", piece) for piece in self.ids):
            raise ValueError("a piece of the vocabulary goes on after a word's or a line's end")
        after = set(re.findall(f"(?<={_LETTER})[!-~]", "\n".join(self.ids)))
        marks = re.escape("".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c not in after))
        self.parts = re.compile(f"{BLANK}*{_LETTER}++(?=[{marks}{BLANK}\n]|\\Z)|{BLANK}*[^{BLANK}\n]+|{BLANK}+|\n").findall
        self.known: dict[str, bytes] = {}
        self.size = 0

    def _merge_few(self, symbols: list[str]) -> list[str]:
        """Merge a short part, whose agenda is a list by place that is searched each time."""
        order = self.order.get
        agenda = [order(pair, _NEVER) for pair in map(str.__add__, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < _NEVER:
            k = agenda.index(best)
            merged = symbols[k] = symbols[k] + symbols.pop(k + 1)
            del agenda[k]
            if k < len(agenda):
                agenda[k] = order(merged + symbols[k + 1], _NEVER)
            if k:
                agenda[k - 1] = order(symbols[k - 1] + merged, _NEVER)
        return symbols

    def _merge_many(self, symbols: list[str]) -> list[str]:
        """Merge a long part, whose agenda is a heap."""
        order, count = self.order, len(symbols)
        agenda = [(order[pair], k, 2) for k, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in order]
        heapify(agenda)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while agenda:
            _, left, size = heappop(agenda)
            right = after[left]
            if not symbols[left] or right == count or len(symbols[left]) + len(symbols[right]) != size:
                continue
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = ""
            following, previous = after[right], before[left]
            after[left] = following
            if following < count:
                before[following] = left
                pair = merged + symbols[following]
                if pair in order:
                    heappush(agenda, (order[pair], left, len(pair)))
            if previous >= 0:
                pair = symbols[previous] + merged
                if pair in order:
                    heappush(agenda, (order[pair], previous, len(pair)))
        return list(filter(None, symbols))

    def merge(self, part: str) -> list[int]:
        """The ids of one part of a text."""
        found: list[int] = []
        for symbol in (self._merge_few if len(part) <= _FEW else self._merge_many)(list(part)):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            else:
                found += [self.bytes[b] for b in symbol.encode()]
        return found

    def _learn(self, new: list[str]) -> None:
        # Behind a line end, for which the library gives two ids: the blank it adds and the end.
        for part, wanted in zip(new, self.library.encode(["\n" + part.replace(BLANK, " ") for part in new], num_threads=1)):
            found = self.merge(part)
            if found != wanted[2:]:
                raise RuntimeError(f"the library encodes {part!r} as {wanted[2:]}, not as {found}")
            self.known[part] = array("i", found).tobytes()
            self.size += _ENTRY_BYTES + 4 * len(part) + 4 * len(found)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        cut = [self.parts(self.library.normalize(text)) for text in texts]
        if self.size > _REMEMBERED_BYTES:
            self.known, self.size = {}, 0
        self._learn([part for part in set().union(*cut) if part not in self.known])
        return [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32) for parts in cut]

    def decode(self, ids: np.ndarray, first: bool = True) -> str:
        """The text of some ids; the blank put before a text is dropped from the ``first``."""
        if first:
            return self.library.decode(ids.tolist())
        return self.library.decode([self.ids["a"], *ids.tolist()])[1:]


def encode(docs: DataFrame, model_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, without begin or end ids, and decode the ids again.

    Returns the id, ``ids`` and ``decoded``, one row for each row given. A null or empty text
    has no ids and decodes to an empty text; repeated rows are encoded again each; an empty
    table gives no rows; other columns are ignored. Long texts are handled part by part.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model.value)
        for piece in pieces(batches):
            whole = [list(segments(text or "")) for text in piece.column("text").to_pylist()]
            # The blank that begins a later part is the one that the library adds.
            flat = [part[1:] if k else part for parts in whole for k, part in enumerate(parts)]
            if len(flat) <= len(whole):
                ids = encoder.encode(flat)
            else:
                ids = [encoder.encode([part])[0] for part in flat]
            ends = np.cumsum([0, *map(len, whole)])
            decoded = ["".join(encoder.decode(own, k == 0) for k, own in enumerate(ids[a:b])) for a, b in zip(ends[:-1], ends[1:])]
            until = np.cumsum([0, *map(len, ids)])[ends]
            values = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))
            lists = pa.ListArray.from_arrays(pa.array(until, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([piece.column("id"), lists, pa.array(decoded, pa.string())], names=["id", "ids", "decoded"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id)


def sentence_pieces_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's ids, and the digest of the text they decode to.
    ``TOKENIZER_DIR`` names the folder of the vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    coded = encode(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
