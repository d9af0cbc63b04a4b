"""Linked tokens against a plain restatement over all documents."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.conftest import sentence
from tripwright.llm.token_alignment import Aligner, align_tokens, parts

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"]


@pytest.fixture(scope="module")
def sides():
    """Functions that give a text's tokens as (id, bytes), straight from the two libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True

    def of_a(text):
        encoding, data = a.encode(f" {text}", add_special_tokens=False), f" {text}".encode()
        # a byte-level token has one character for each of its bytes
        out, start = [], 0
        for i, token in zip(encoding.ids, encoding.tokens):
            out.append((i, data[start: start + len(token)]))
            start += len(token)
        return out

    def of_b(text):
        return [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]

    return of_a, of_b


def spans(tokens):
    out, at = [], 0
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def restated(sides, text):
    """Groups as pairs of id lists, by walking over the text's bytes."""
    if not text:
        return []
    tokens = [side(text) for side in sides]
    if any(b"".join(data for _, data in side) != f" {text}".encode() for side in tokens):
        return []
    a, b = map(spans, tokens)
    ends = sorted({end for _, _, end in a} & {end for _, _, end in b})
    return [([i for i, _, end in a if start < end <= stop], [i for i, _, end in b if start < end <= stop]) for start, stop in zip([0, *ends], ends)]


TEXTS = ["Plain words, aligned.", "naïve façade — über 東京 🙂🙂", "  leading and   inner  spaces \n\n\ttabs", "<|endoftext|> is <s>text</s> here", "a▁b", "<0x41>",
         "x" * 300, "1234567890 3.14159", "\x00\x01", "don't they're", " ", "½ ² Ⅷ ſ ﬁ", None, "", "Plain words, aligned."]


@pytest.mark.parametrize("block_bytes", [1 << 22, 60])
def test_links_equal_a_plain_restatement(spark, sides, block_bytes):
    rng = random.Random(3)
    texts = TEXTS + [sentence(rng, rng.randrange(1, 60)) for _ in range(40)]
    rows = list(enumerate(texts)) + [(None, texts[0]), (3, texts[3])]
    links = [[(i, j) for left, right in restated(sides, text) for i in left for j in right] for _, text in rows]
    counts = Counter(pair for found in links for pair in set(found))
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    want = []
    for (doc_id, text), found in zip(rows, links):
        groups = restated(sides, text)
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        want.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(found),
                     sum(counts[p] == best[p[0]] for p in found), sum(counts[p] for p in found), sha256(written.encode()).hexdigest() if groups else ""))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = align_tokens(docs, *PATHS, block_bytes=block_bytes).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(n > 0 for _, n, *_ in want) > 50


def test_parts_have_the_tokens_of_the_whole_text():
    aligner = Aligner(*(open(path, "rb").read() for path in PATHS))
    assert not [t for t in aligner.b.bytes if b" " in t.lstrip(b" ")]  # so no piece reaches over a cut
    rng = random.Random(4)
    text = " " + "".join(rng.choice([" word", " Ünder", "\n", "  ", " 12", ".", " ½", "'s", " 東京", "x", "\x1c", " "]) for _ in range(4000))
    cut = list(parts(text, 50))
    assert "".join(cut) == text and len(cut) > 50
    for side in (aligner.a, aligner.b):
        assert [i for part in cut for i in side.encode(part)] == side.encode(text)


def test_odd_tables(docs, rows, no_docs):
    got = align_tokens(docs, *PATHS)
    assert got.count() == len(rows) and got.where("n_a = 0 and groups_sha256 = ''").count() >= 3
    assert align_tokens(no_docs, *PATHS).count() == 0
