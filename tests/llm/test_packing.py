import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from feedlens.llm import packing
from feedlens.llm.packing import END_ID, WordEncoder, cuts, fill, pack
from feedlens.llm.vectors import text_bytes

FILE = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def odd_texts():
    """Made-up strings that mix words, marks and every kind of white space."""
    rng = random.Random(3)
    parts = ["a", "Word", "it's", "été", "中文", "12", "...", "!", " ", "  ", "\n", "\t", "\r\n", " ", " ", "　", "\u0085", "\x1c", "à", "<|endoftext|>", "\x00", "🙂"]
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]


def test_word_wise_ids_equal_those_of_the_whole_text():
    texts = odd_texts()
    got = WordEncoder(open(FILE, encoding="utf-8").read()).encode(*text_bytes(pa.array(texts)))
    whole = Tokenizer.from_file(FILE)
    assert [g.tolist() for g in got] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


class Counting:
    """A tokenizer that notes how many texts it was given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_many_words_are_encoded_once():
    encoder = WordEncoder(open(FILE, encoding="utf-8").read())
    encoder.tokenizer = counting = Counting(encoder.tokenizer)
    texts = [" ".join(f"w{k}" for k in range(start, start + 50_000)) for start in range(0, 300_000, 50_000)]
    first, second = ([encoder.encode(*text_bytes(pa.array([text])))[0].tolist() for text in texts] for _ in range(2))
    assert first == second and counting.texts == 300_000


def test_ids_stay_right_when_words_are_forgotten(monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", 20_000)
    encoder, whole, sizes = WordEncoder(open(FILE, encoding="utf-8").read()), Tokenizer.from_file(FILE), []
    for start in range(0, 3000, 100):
        texts = odd_texts()[start : start + 100] + [f"again and again {start}"]
        got = encoder.encode(*text_bytes(pa.array(texts)))
        assert [g.tolist() for g in got] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
        sizes.append(len(encoder.known))
    assert any(0 < b < a for a, b in zip(sizes, sizes[1:]))


def test_sequences_keep_every_limit_and_every_token(make_docs):
    rng = random.Random(8)
    rows = [(k, " ".join(rng.choices(["one", "two", "three"], k=rng.choice([1, 30, 400, 3000])))) for k in range(150)] + [(150, None), (151, ""), (7, "one"), (7, "one")]
    packed = pack(make_docs(rows), FILE, prompt="node", max_tokens=512, max_segments=5, max_loss=400).toPandas()
    sequences = packed.groupby("sequence_id")
    assert sequences["length"].sum().max() <= 512 and sequences.size().max() <= 5
    for _, own in sequences:
        own = own.sort_values("offset")
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    whole = Tokenizer.from_file(FILE)
    prompt = whole.encode("made up").ids
    for doc, own in packed[packed["doc_id"] != 7].groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.sort_values("start")["ids"]), np.uint32).tolist()
        assert ids == prompt + whole.encode(dict(rows)[doc] or "", add_special_tokens=False).ids + [END_ID]
    # The limit on loss-bearing tokens is the one that binds here.
    assert (packed["length"].sum() - len(prompt) * len(rows)) / 400 > 0.9 * packed["sequence_id"].nunique()


def test_an_empty_table_and_cuts():
    assert list(cuts(10, 4, 5, 3)) == [(0, 5), (5, 8), (8, 10)]
    assert fill(np.zeros((0, 3), np.int64), np.array([1, 1, 1])) == []
    assert fill(np.array([[6, 1], [5, 1], [4, 1], [1, 1]]), np.array([10, 2])) == [[0, 2], [1, 3]]


def test_empty_table(make_docs):
    assert pack(make_docs([]), FILE).count() == 0
