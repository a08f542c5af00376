"""Vectors as short codes: each part of a vector is replaced by its nearest codebook entry."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.vectors import mix
from feedlens.session import materialize

PARTS, CODES, ROUNDS = 16, 64, 2
SCALE = 256
LARGEST = 1 << 28  # scaled components beyond it count as it, so that squares stay exact
SALTS = 32
_CELLS = 1 << 16  # remembered cells for each part
_ROWS = 4096
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Cells:
    """The nearest entry of one part's codebook, found through a grid of coarse cells.

    A cell's box bounds the distance from any of its points to each entry. An entry whose
    least distance exceeds another's greatest is nearest nowhere in the box. What is left is
    remembered by the cell's hash, and points are compared with those entries alone.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        spread = int((entries.max(axis=0) - entries.min(axis=0)).max())
        self.shift = max(0, spread.bit_length() - 3)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.cells = np.zeros((0, self.entries.shape[1]), np.int64)
        self.open = np.zeros((0, len(self.entries)), bool)

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        """Whether each entry may be the nearest to a point of each cell."""
        least = np.zeros((len(cells), len(self.entries)), np.int64)
        most = least.copy()
        for low, entry in zip((cells << self.shift).T, self.entries.T):
            below = low[:, None] - entry
            above = below + (1 << self.shift) - 1
            gap = np.maximum(np.maximum(below, -above), 0)
            reach = np.maximum(np.abs(below), np.abs(above))
            least += gap * gap
            most += reach * reach
        return least <= most.min(axis=1)[:, None]

    def _candidates(self, points: np.ndarray) -> np.ndarray:
        cells = points >> self.shift
        keys = np.zeros(len(points), np.uint64)
        for column in cells.T:
            keys = mix((keys + column.astype(np.uint64)) * _ODD)
        distinct, first, back = np.unique(keys, return_index=True, return_inverse=True)
        new = first[~np.isin(distinct, self.keys)]
        if len(new):
            if len(self.keys) + len(new) > _CELLS:
                self._forget()
                new = first
            all_keys = np.concatenate([self.keys, keys[new]])
            order = np.argsort(all_keys)
            self.keys = all_keys[order]
            self.cells = np.concatenate([self.cells, cells[new]])[order]
            self.open = np.concatenate([self.open, self._undominated(cells[new])])[order]
        at = np.searchsorted(self.keys, distinct)[back]
        found = self.open[at]
        # Another cell with the same hash says nothing about this one.
        found[(self.cells[at] != cells).any(axis=1)] = True
        return found

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the first of equally near ones, and the squared distance."""
        point, entry = np.nonzero(self._candidates(points))
        apart = points[point] - self.entries[entry]
        squares = (apart * apart).sum(axis=1)
        starts = np.searchsorted(point, np.arange(len(points)))
        least = np.minimum.reduceat(squares, starts)
        hits = np.flatnonzero(squares == least[point])
        _, first = np.unique(point[hits], return_index=True)
        return entry[hits[first]], least


def _points(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The batch's vectors as parts x rows x components."""
    flat = batch.column("scaled").flatten().to_numpy()
    return flat.reshape(batch.num_rows, parts, -1).swapaxes(0, 1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def _sums(scaled: DataFrame, codebooks: np.ndarray) -> list:
    """Per part and entry: how many parts it is nearest to, and their sums by component."""
    parts, codes, width = codebooks.shape
    columns = [f"c{k}" for k in range(width)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [Cells(entries) for entries in codebooks]
        sums = np.zeros((parts, codes, width + 1), np.int64)
        for batch in _slices(batches):
            for part, points in enumerate(_points(batch, parts)):
                entry, _ = cells[part].nearest(points)
                np.add.at(sums[part], entry, np.column_stack([np.ones(len(points), np.int64), points]))
        part, entry = np.nonzero(sums[:, :, 0])
        values = [part, entry, *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(v)) for v in values], names=["part", "entry", "n", *columns])

    found = scaled.select("scaled").mapInArrow(count, "part long, entry long, n long, " + ", ".join(f"{c} long" for c in columns))
    wide = {c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("n", *columns)}
    return found.groupBy("part", "entry").agg(*wide.values()).collect()


def scaled_vectors(vectors: DataFrame, vector: str, parts: int) -> DataFrame:
    """The rows whose vector can be coded, with its components as integers in ``scaled``."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & finite).select("*", steps.alias("scaled"))


def compress(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    parts: int = PARTS,
    codes: int = CODES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Code vectors by ``parts`` codebooks of ``codes`` entries each.

    Components become ``floor(256 * x)``. The codebooks start as the parts of the vectors
    with the smallest ids; in each round every part goes to its nearest entry, and each entry
    moves to the mean of its parts, rounded down. Only sums by entry reach the driver, so its
    work doesn't grow with the rows.

    Returns a stored table with the id, the label, ``codes`` (an entry number for each part)
    and ``error`` (the summed squared distances), and the codebooks. Rows whose vector is
    null, empty, or holds a null or non-finite component are left out, as are those of another
    length than the first vector. Repeated rows are coded again each; an empty table gives no
    rows and no entries; other columns are ignored.
    """
    if codes > 256:
        raise ValueError("an entry number must fit in a byte")
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    rows = scaled_vectors(rows, "vector", parts).drop("vector")
    first = [r["scaled"] for r in rows.orderBy("id", "scaled").limit(codes).select("scaled").collect()]
    width = len(first[0]) if first else parts
    rows = rows.where(F.size("scaled") == width)
    books = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, parts, width // parts).swapaxes(0, 1).copy()
    for _ in range(rounds if first else 0):
        for part, entry, n, *sums in _sums(rows, books):
            books[part, entry] = [int(s) // int(n) for s in sums]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [Cells(entries) for entries in books] if books.size else []
        for batch in _slices(batches):
            found = [own.nearest(points) for own, points in zip(cells, _points(batch, parts))]
            numbers = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            error = np.sum([squares for _, squares in found], axis=0)
            coded = pa.array([row.tobytes() for row in numbers], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), coded, pa.array(error)], names=["id", "label", "codes", "error"])

    kinds = {n: rows.schema[n].dataType.simpleString() for n in ("id", "label")}
    coded = rows.mapInArrow(code, f"id {kinds['id']}, label {kinds['label']}, codes binary, error long")
    return materialize(coded, "vector_codes"), books


def with_label_error(coded: DataFrame, salts: int = SALTS) -> DataFrame:
    """Add ``label_error``, the summed error of all rows with an equal label; nulls are equal.

    The sums are repeated under a few salts, so a label that many rows share is joined in as
    many tasks.
    """
    salted = coded.withColumn("_salt", F.pmod(F.xxhash64("id", "codes"), F.lit(salts)).cast("int"))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    spread = totals.select(F.col("label").alias("_label"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_other"))
    on = (F.col("_salt") == F.col("_other")) & F.col("label").eqNullSafe(F.col("_label"))
    return salted.join(spread.hint("merge"), on).drop("_salt", "_other", "_label")


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings in hexadecimal digits, their errors, and the codebooks' digest."""
    coded, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_label_error(coded).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
