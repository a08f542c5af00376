"""An interpolated modified Kneser-Ney trigram model, counted and applied by Spark."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.vectors import mix, pieces, text_bytes, word_hashes
from feedlens.session import job_folder

END, BEGIN = np.uint64(0x1F0E3DAD99908345), np.uint64(0x2545F4914F6CDD1D)
PIECE_BYTES = 1 << 23
_ODD = np.uint64(0xD6E8FEB86659FD93)
# What is kept of a word: how often it occurs, after how many different words, the sum of its
# pairs' counts, and how many different words follow it with a count of one, two and more. A
# pair's count is the number of different words before it, or how often it begins a text.
WORD = np.dtype([("count", "u8"), ("before", "u4"), ("after", "u8"), ("once", "u4"), ("twice", "u4"), ("more", "u4")])
_SPREAD = 8  # parts that the triples around one middle word are dealt to
_TRIPLES = "part int, n_rows long, words binary, places binary, n binary"
_TOTALS = "kind int, part int, n1 long, n2 long, n3 long, n4 long, items long, tokens long"
_FILES = ("start", "key", "code", "value")


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's hash and that of the one before it, and where each row's tokens begin.
    A row is its words, A-Z lower-cased, and one end."""
    words, rows = word_hashes(*text_bytes(texts))
    begins = rows + np.arange(len(rows))
    token = np.full(begins[-1], END, np.uint64)
    token[np.arange(len(words)) + np.repeat(np.arange(len(rows) - 1), np.diff(rows))] = words
    before = np.empty_like(token)
    before[1:] = token[:-1]
    before[begins[:-1]] = BEGIN
    return token, before, begins


def _earlier(before: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The hash of the token two before each; the first two tokens of a row have none."""
    earlier = np.empty_like(before)
    earlier[1:] = before[:-1]
    earlier[begins[:-1]] = BEGIN
    return earlier


def _split(part: np.ndarray, parts: int) -> list[np.ndarray]:
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, parts)))


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else order
    return keys[order][starts], np.add.reduceat(values[order], starts) if len(keys) else values


def _save(path: str, array: np.ndarray) -> None:
    """Write a file whole or not at all, so that a task that runs again does no harm."""
    own = f"{path}.{os.getpid()}-{os.urandom(4).hex()}"
    with open(own, "wb") as file:
        np.save(file, array)
    os.replace(own, path)


def _narrow(counts: np.ndarray) -> np.ndarray:
    """The same counts in the smallest type that holds them all."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _save_table(path: str, keys: np.ndarray, values: np.ndarray) -> None:
    """Write sorted hashes and a row of counts for each, in about six bytes a key.

    Of a hash, the first 16 bits say in which run it lies (``start``) and the next 32 are its
    key there; one lookup in many millions may take one hash for another. As few rows of
    counts are different, each is stored once (``value``) and its number per key (``code``).
    """
    row = values if values.ndim == 1 else np.zeros(len(values), np.uint64)
    for column in values.T if values.ndim > 1 else ():
        row = mix(row * _ODD + column.astype(np.uint64))
    _, at, code = np.unique(row, return_index=True, return_inverse=True)
    start = np.searchsorted(keys, np.arange(1 << 16, dtype=np.uint64) << np.uint64(48))
    for name, array in zip(_FILES, (_narrow(np.append(start, len(keys))), (keys >> np.uint64(16)).astype(np.uint32), _narrow(code), values[at])):
        _save(f"{path}.{name}.npy", array)


def _find(start: np.ndarray, known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes a stored table has, and where: a binary search in each one's run."""
    run, rest = (keys >> np.uint64(48)).astype(np.int64), (keys >> np.uint64(16)).astype(np.uint32)
    low, end = start[run].astype(np.int64), start[run + 1].astype(np.int64)
    high = end.copy()
    while len(going := np.flatnonzero(low < high)):
        middle = (low[going] + high[going]) // 2
        less = known[middle] < rest[going]
        low[going[less]], high[going[~less]] = middle[less] + 1, middle[~less]
    hit = np.flatnonzero(low < end)
    hit = hit[known[low[hit]] == rest[hit]]
    return hit, low[hit]


def _totals(kind: int, part: int, counts: np.ndarray, n: int) -> pa.Table:
    few = [int((counts == k).sum()) for k in (1, 2, 3, 4)]
    return pa.table({c: pa.array([v], pa.int32() if k < 2 else pa.int64()) for k, (c, v) in enumerate(zip(("kind", "part", "n1", "n2", "n3", "n4", "items", "tokens"), (kind, part, *few, len(counts), n)))})


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many items occur 1 to 4 times.
    Where these are too few to tell, half of the count up to 1.5."""
    found = [0.0, 0.5, 1.0, 1.5]
    if n1 and n2:
        y = n1 / (n1 + 2 * n2)
        found = [0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


@dataclass
class LanguageModel:
    """Sorted hash arrays in files of a folder that all workers see, and a few totals.

    Workers map the files into memory, so they share one copy and read only what they look
    up. Each part of the triples, of their contexts (the first two words), of the pairs and of
    the words has files of its own. A worker that doesn't see all of them fails.
    """

    folder: str
    n_files: int
    triple_parts: int
    word_parts: int
    train_tokens: int
    vocabulary: int
    pairs: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    spare: float  # share of the lower order that is left for words never seen

    @cached_property
    def files(self) -> dict[str, np.ndarray]:
        names = [f"{kind}-{k}.{x}" for kind in ("triple", "context", "pair") for k in range(self.triple_parts) for x in _FILES]
        names += [f"word-{k}.{x}" for k in range(self.word_parts) for x in ("key", "value")]
        files = {n: np.load(f"{self.folder}/{n}.npy", mmap_mode="r") for n in names if os.path.exists(f"{self.folder}/{n}.npy")}
        if len(files) != self.n_files:
            raise FileNotFoundError(f"{self.folder} has {len(files)} of the model's {self.n_files} files")
        return files

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "files"}

    def _look_up(self, kind: str, parts: int, part: np.ndarray, keys: np.ndarray, empty: np.ndarray) -> np.ndarray:
        found = np.zeros((len(keys), *empty.shape[1:]), empty.dtype)
        for k, places in enumerate(_split(part, parts)):
            known = self.files.get(f"{kind}-{k}.key")
            if known is None or not len(places) or not len(known):
                continue
            if kind == "word":
                at = np.minimum(np.searchsorted(known, keys[places]), len(known) - 1)
                hit = np.flatnonzero(known[at] == keys[places])
                at = at[hit]
            else:
                hit, at = _find(self.files[f"{kind}-{k}.start"], known, keys[places])
                at = self.files[f"{kind}-{k}.code"][at]
            found[places[hit]] = self.files[f"{kind}-{k}.value"][at]
        return found

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per row: its tokens, how many of them are known, their log10 probability, and
        that by word counts alone with one added to each."""
        token, before, begins = tokens(texts)
        words, back = np.unique(np.concatenate([token, before]), return_inverse=True)
        facts = self._look_up("word", self.word_parts, (words % np.uint64(self.word_parts)).astype(np.int64), words, np.zeros(0, WORD))
        own, context = facts[back[: len(token)]], facts[back[len(token) :]]
        earlier, part = _earlier(before, begins), _part(before, token, self.triple_parts)
        pairs, at, again = np.unique(mix(before * _ODD + token), return_index=True, return_inverse=True)
        seen = self._look_up("pair", self.triple_parts, part[at], pairs, np.zeros(0, np.uint32))[again]
        two = mix(earlier * _ODD + before)
        triples, at, again = np.unique(mix(two * _ODD + token), return_index=True, return_inverse=True)
        seen_triple = self._look_up("triple", self.triple_parts, part[at], triples, np.zeros(0, np.uint32))[again]
        two, at, again = np.unique(two, return_index=True, return_inverse=True)
        first = part[at] // _SPREAD * _SPREAD
        follow = sum(self._look_up("context", self.triple_parts, first + k, two, np.zeros((0, 4), np.int64)) for k in range(_SPREAD))[again]
        lower = (own["before"] - self.word_discounts[np.minimum(own["before"], 3)]) / max(1, self.pairs) + self.spare / (self.vocabulary + 1)
        after = np.stack([context[name].astype(np.int64) for name in ("after", "once", "twice", "more")], axis=1)
        chance = _interpolated(seen_triple, follow, self.triple_discounts, _interpolated(seen, after, self.pair_discounts, lower))
        plain = (own["count"].astype(np.float64) + 1) / (self.train_tokens + self.vocabulary + 1)
        starts = begins[:-1]
        add = lambda values: np.add.reduceat(values, starts) if len(starts) else np.zeros(0)
        return {"n_tokens": np.diff(begins), "n_known": add((own["count"] > 0).astype(np.int64)), "base_score": add(np.log10(plain)), "score": add(np.log10(chance))}


def _interpolated(seen: np.ndarray, context: np.ndarray, cut: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted shares of what follows a context, and the lower order for the rest. A
    context is its total and how many words follow it with a count of one, two and more."""
    total = np.maximum(1, context[:, 0])
    rest = np.where(context[:, 0] > 0, context[:, 1:] @ cut[1:] / total, 1.0)
    return (seen - cut[np.minimum(seen, 3)]) / total + rest * lower


def _part(middle: np.ndarray, last: np.ndarray, parts: int) -> np.ndarray:
    """Triples go by their middle word, and those of each to eight parts by their last, so
    all triples that end in one pair are in one part."""
    return (mix(middle) % np.uint64(parts // _SPREAD) * np.uint64(_SPREAD) + (last >> np.uint64(61))).astype(np.int64)


def train(docs: DataFrame, text: str = "text") -> LanguageModel:
    """Count every three neighbouring tokens in the documents and write the model.

    Nulls count as empty texts. Triples are summed within each task first, so a frequent one
    is sent once per piece of text, as places in a list of the piece's words. The files are written
    below ``spark.checkpoint.dir``, which must be a path that workers can open; nothing but
    totals reaches the driver.
    """
    spark = docs.sparkSession
    place = urlparse(job_folder(spark, "language_model"))
    if place.scheme not in ("", "file"):
        raise ValueError("spark.checkpoint.dir must be a mounted path for the workers to map the model's files")
    folder = place.path
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    triple_parts, word_parts = _SPREAD * (int(size // (16 * PIECE_BYTES)) + 1), int(size // (16 * PIECE_BYTES)) + 4

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=PIECE_BYTES):
            token, before, begins = tokens(piece.column("text"))
            earlier = _earlier(before, begins)
            _, at, n = np.unique(mix(mix(earlier * _ODD + before) * _ODD + token), return_index=True, return_counts=True)
            order = np.lexsort((token[at], before[at]))  # neighbours are alike, so they compress well
            at, n = at[order], n[order]
            data = []
            for k, p in enumerate(_split(_part(before[at], token[at], triple_parts), triple_parts)):
                if len(p):
                    words, places = np.unique(np.concatenate([x[at[p]] for x in (earlier, before, token)]), return_inverse=True)
                    data.append((k, len(p), words.tobytes(), *(zlib.compress(_narrow(x).tobytes(), 1) for x in (places, n[p]))))
            columns = list(zip(*data)) or [()] * 5
            kinds = (pa.int32(), pa.int64(), *[pa.binary()] * 3)
            yield pa.RecordBatch.from_arrays([pa.array(*x) for x in zip(columns, kinds)], ["part", "n_rows", "words", "places", "n"])

    def merge_triples(key: tuple, table: pa.Table) -> pa.Table:
        part, sent, times = key[0].as_py(), [], []
        for rows, words, *packed in zip(*(table.column(c).to_pylist() for c in ("n_rows", "words", "places", "n"))):
            places, n = map(zlib.decompress, packed)
            sent.append(np.frombuffer(words, np.uint64)[np.frombuffer(places, f"u{len(places) // (3 * rows)}")].reshape(3, -1))
            times.append(np.frombuffer(n, f"u{len(n) // rows}").astype(np.int64))
        earlier, first, second = np.concatenate(sent, axis=1)
        n = np.concatenate(times)

        def save(kind: str, keys: np.ndarray, values: np.ndarray) -> None:
            _save_table(f"{folder}/{kind}-{part}", keys, values)

        keys = mix(mix(earlier * _ODD + first) * _ODD + second)
        _, at = np.unique(keys, return_index=True)
        keys, n = _sums(keys, n)
        earlier, first, second = earlier[at], first[at], second[at]
        inner = first != BEGIN  # a text's first word has only its begin as context
        triples = n[inner]
        save("triple", keys[inner], triples)
        two, back = np.unique(mix(earlier[inner] * _ODD + first[inner]), return_inverse=True)
        weights = (triples, triples == 1, triples == 2, triples > 2)
        save("context", two, np.stack([np.bincount(back, w, len(two)).astype(np.int64) for w in weights], axis=1))

        pairs = mix(first * _ODD + second)
        _, at = np.unique(pairs, return_index=True)
        _, often = _sums(pairs, n.astype(np.int64))
        pairs, n = _sums(pairs, np.where(inner, 1, n).astype(np.int64))
        save("pair", pairs, n)
        words, back = np.unique(np.concatenate([first[at], second[at]]), return_inverse=True)
        left, right = back[: len(at)], back[len(at) :]
        facts = np.zeros(len(words), WORD)
        facts["count"], facts["before"] = np.bincount(right, often, len(words)), np.bincount(right, minlength=len(words))
        facts["after"] = np.bincount(left, n, len(words))
        for name, own in (("once", n == 1), ("twice", n == 2), ("more", n > 2)):
            facts[name] = np.bincount(left[own], minlength=len(words))
        parts = [(k, p) for k, p in enumerate(_split((words % np.uint64(word_parts)).astype(np.int64), word_parts)) if len(p)]
        # The totals travel with the words of some part, so that one job counts everything.
        totals = pa.concat_tables([_totals(0, part % word_parts, n, int(n.sum())), _totals(2, part % word_parts, triples, int(triples.sum()))])
        sent = pa.table({"part": pa.array([k for k, _ in parts], pa.int32()), "word": [words[p].tobytes() for _, p in parts], "facts": [zlib.compress(facts[p].tobytes(), 1) for _, p in parts]})
        return pa.concat_tables([totals, sent], promote_options="default")

    def merge_words(key: tuple, table: pa.Table) -> pa.Table:
        sent = table.filter(table.column("kind").is_null())
        totals = table.filter(table.column("kind").is_valid()).drop(["word", "facts"])
        if not sent.num_rows:
            return totals
        words = np.frombuffer(b"".join(sent.column("word").to_pylist()), np.uint64)
        facts = np.frombuffer(b"".join(map(zlib.decompress, sent.column("facts").to_pylist())), WORD)
        merged = None
        for name in WORD.names:
            found, values = _sums(words, facts[name].astype(np.int64))
            merged = np.zeros(len(found), WORD) if merged is None else merged
            merged[name] = values
        _save(f"{folder}/word-{key[0].as_py()}.key.npy", found)
        _save(f"{folder}/word-{key[0].as_py()}.value.npy", merged)
        real = merged[found != BEGIN]
        return pa.concat_tables([totals, _totals(1, key[0].as_py(), real["before"], int(real["count"].sum()))])

    os.makedirs(folder, exist_ok=True)
    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, _TRIPLES)
    merged = counted.groupBy("part").applyInArrow(merge_triples, f"{_TOTALS}, word binary, facts binary")
    sums = merged.groupBy("part").applyInArrow(merge_words, _TOTALS).groupBy("kind")
    sums = sums.agg(F.count(F.lit(1)).alias("parts"), *(F.sum(c).alias(c) for c in ("n1", "n2", "n3", "n4", "items", "tokens"))).collect()
    none = dict.fromkeys(("parts", "n1", "n2", "n3", "n4", "items", "tokens"), 0)
    of_pairs, of_words, of_triples = (next((r.asDict() for r in sums if r.kind == kind), none) for kind in range(3))
    n_files = 3 * len(_FILES) * of_triples["parts"] + 2 * of_words["parts"]
    few = lambda row: [row[f"n{k}"] for k in (1, 2, 3, 4)]
    pairs, vocabulary, cut = of_pairs["items"], of_words["items"], discounts(*few(of_words))
    rare = few(of_words)
    taken = cut[1] * rare[0] + cut[2] * rare[1] + cut[3] * (vocabulary - rare[0] - rare[1])
    return LanguageModel(folder, n_files, triple_parts, word_parts, of_words["tokens"], vocabulary, pairs, discounts(*few(of_triples)), discounts(*few(of_pairs)), cut, taken / pairs if pairs else 1.0)


def score(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities of the
    whole text) to every document; ``score / n_tokens`` gives the perplexity. A null text is
    an empty one: its end alone. Columns with these names are replaced."""
    kinds = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    def judge(texts: pd.Series) -> pd.DataFrame:
        column = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string(), from_pandas=True)], ["text"])
        parts = [pd.DataFrame(model.score(piece.column("text"))) for piece in pieces([column])]
        return pd.concat(parts) if parts else pd.DataFrame({name: [] for name in kinds})

    judged = docs.drop(*kinds).withColumn("_judged", judge(F.col(text)))
    return judged.select(*docs.drop(*kinds).columns, *(F.col(f"_judged.{name}").alias(name) for name in kinds))


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of the documents that aren't held
    out: a seventh of the ids, by CRC-32, is."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    scored = score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
