import os
import random

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlens.llm.token_alignment import alignments, match_ends, with_support
from feedlens.session import materialize

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"


def plain(texts):
    """Groups and links of each text by comparing the byte ranges of all tokens."""
    words, library = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    words.encode_special_tokens = True
    points = [*range(33, 127), *range(161, 173), *range(174, 256)]
    points = {chr(b): b for b in points} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in points)}
    result = []
    for text in texts:
        a = words.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = library.encode(text) if text else []
        spelled_a = [bytes(points[c] for c in words.id_to_token(k)) for k in a]
        spelled_b = [bytes([int(p[3:5], 16)]) if library.is_byte(k) else p.replace("▁", " ").encode() for k in b for p in [library.id_to_piece(k)]]
        if b"".join(spelled_a) != f" {text}".encode() or b"".join(spelled_b) != f" {text}".encode():
            result.append(([], [], [], []))
            continue
        ranges = []
        for ids, spelled in ((a, spelled_a), (b, spelled_b)):
            at, own = 0, []
            for k, s in zip(ids, spelled):
                own.append((k, at, at + len(s)))
                at += len(s)
            ranges.append(own)
        links = [(x, y) for x, s, e in ranges[0] for y, t, f in ranges[1] if s < f and t < e]
        ends = sorted({e for *_, e in ranges[0]} & {e for *_, e in ranges[1]})
        groups = [[",".join(str(k) for k, _, e in own if low < e <= high) for own in ranges] for low, high in zip([0, *ends], ends)]
        result.append((a, b, ["|".join(g) for g in groups], links))
    return result


def texts():
    """Made-up strings of words, marks, unknown signs and white space."""
    rng = random.Random(6)
    parts = ["a", "tokenization", " words", "été", "中文", "1234", "...", "!?", " ", "  ", "\n", "<|endoftext|>", "<s>", "🙂", "naïve", " über", "x"]
    odd = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(120)]
    return [*odd, "same text here", "same text here", "a ▁ b", "▁", "", None]


def test_one_to_one_stretches_and_irregular_groups():
    a, b = [1, 2, 3, 4, 5, 6, 9, 10, 12], [1, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12]
    assert match_ends(a, b) == ([5, 6, 6, 6, 8, 8], [5, 5, 6, 7, 9, 10], [6, 8], [7, 10])
    assert match_ends(a, a) == ([], [], [], []) and match_ends([], []) == ([], [], [], [])


def test_alignment_and_support_equal_a_comparison_of_all_tokens(make_docs):
    rows = list(enumerate(texts()))
    docs = make_docs(rows).repartition(3)
    found = materialize(alignments(docs, *FILES), "test")
    want = plain([t for _, t in rows])
    got = {r["id"]: r for r in found.collect()}
    for k, (a, b, groups, _) in enumerate(want):
        r = got[k]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups"]) == (len(a), len(b), len(groups), ";".join(groups)), rows[k]
    total, best = {}, {}
    for *_, links in want:
        for link in links:
            total[link] = total.get(link, 0) + 1
    for (_, b), n in total.items():
        best[b] = max(best.get(b, 0), n)
    supported = {r["id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in with_support(found, 32_000).collect()}
    assert supported == {
        k: (len(links), sum(total[x] == best[x[1]] for x in links), sum(total[x] for x in links)) for k, (*_, links) in enumerate(want)
    }


def test_a_long_text_equals_its_parts_together(make_docs):
    rng = random.Random(2)
    words = [rng.choice(["one", "tokenization,", "naïve", "1234"]) for _ in range(150_000)]
    long, short = alignments(make_docs([(1, " ".join(words)), (2, " ".join(words[:20_000]))]), *FILES).orderBy("id").collect()
    assert long["groups"].startswith(short["groups"] + ";") and long["groups"].count(";") == long["n_groups"] - 1
    assert sum(long["times"]) == long["n_a"] + long["n_b"] - long["n_groups"]


def test_an_empty_table(make_docs):
    found = materialize(alignments(make_docs([]), *FILES), "test")
    assert with_support(found, 32_000).count() == 0
