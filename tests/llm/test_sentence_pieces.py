import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from feedlens.llm.sentence_pieces import PieceEncoder, encode, segments

FILE = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=FILE)


def odd_texts():
    """Made-up strings of words, marks, unknown signs and every kind of white space."""
    rng = random.Random(4)
    parts = ["a", "Word", "tokens", "été", "中文", "12", "...", "!", " ", "  ", "\n", "\t", "\r\n", " ", "▁", "　", "<s>", "<0x0A>", "<unk>", "\x00", "🙂", "aaaa", "ing", "́"]
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(4000)]


def test_ids_equal_those_of_the_library(library):
    texts = odd_texts()
    encoder = PieceEncoder(open(FILE, "rb").read())
    got = encoder.encode(texts)
    assert [g.tolist() for g in got] == library.encode(texts)
    assert [encoder.decode(g) for g in got] == library.decode(library.encode(texts))


def test_whole_and_long_texts_in_spark(make_docs, library):
    rng = random.Random(9)
    long = " ".join(rng.choice(["one", "two,", " three", "▁four", "5é"]) for _ in range(250_000))
    rows = [(k, t) for k, t in enumerate([*odd_texts()[:200], None, "", " ", long, "x" * 3000, "same", "same"])]
    assert len(list(segments(long))) > 1 and "".join(segments(long)) == long
    got = {r["doc_id"]: (r["ids"], r["decoded"]) for r in encode(make_docs(rows), FILE).collect()}
    assert len(got) == len(rows)
    for k, text in rows:
        want = library.encode(text or "")
        assert got[k] == (want, library.decode(want)), text and text[:50]


def test_an_empty_table(make_docs):
    assert encode(make_docs([]), FILE).count() == 0


def test_both_agendas_agree(library):
    encoder = PieceEncoder(open(FILE, "rb").read())
    for text in [*odd_texts()[:500], "aaaaaaaaaaaaa", "internationalization"]:
        assert encoder._merge_few(list(text)) == encoder._merge_many(list(text))
