"""Token alignment against the libraries that own the vocabularies and a plain count of overlaps."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from papyra.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = ["The quick brown fox, jumps!", "the  quick\n\n  brown\tfox ", "  ", " ", "\n", None, "", "naïve café 日本語 🙂🙂 ▁ odd", "naïve café 日本語 🙂🙂 odd", "a" * 3000,
         "x  y   z   q", "<|endoftext|> <s> </s> <0x41>", "it's we'll 12345 67,890.12 ---- ==>", "\x00\x01 \x7f", "\x1c \x1d  a\x85 b", "word " * 500,
         "The quick brown fox, jumps!", "é ﻿​ zero", " lead", "tail \n ", "٣٤ Ⅻ ² ½", "don 't 's"]


@pytest.fixture(scope="module")
def vocabularies():
    return alignment.load_byte_pairs(f"{FOLDER}/byte_bpe_50k.json"), alignment.load_piece_vocabulary(f"{FOLDER}/piece_bpe_32k.model")


def tokens(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    own.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    size = {i: len(t) for t, i in own.get_vocab().items()}  # a byte-level token has one character for each byte
    for text in texts:
        if not text:
            yield [], [], [], []
            continue
        a, b = own.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
        parts = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(model.id_to_piece, b))]
        same = b"".join(parts) == (" " + text).encode() and sum(size[i] for i in a) == len(b"".join(parts))
        yield (a, b, [size[i] for i in a], [len(p) for p in parts]) if same else ([], [], [], [])


def brute_force(texts):
    """Groups and links from a walk over every byte."""
    out, held, docs = [], [], Counter()
    for a, b, x, y in tokens(texts):
        cover = list(zip((i for i, n in enumerate(x) for _ in range(n)), (i for i, n in enumerate(y) for _ in range(n))))
        links = list(dict.fromkeys(cover))
        ends = sorted({sum(x[:i + 1]) for i in range(len(x))} & {sum(y[:i + 1]) for i in range(len(y))})
        groups = [([a[i] for i in dict.fromkeys(c[0] for c in cover[s:e])], [b[i] for i in dict.fromkeys(c[1] for c in cover[s:e])]) for s, e in zip([0, *ends], ends)]
        out.append((a, b, groups))
        held.append([(a[i], b[j]) for i, j in links])
        docs.update(set(held[-1]))
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    rows = []
    for (a, b, groups), links in zip(out, held):
        text = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        rows.append((len(a), len(b), len(groups), len(links), sum(docs[p] == best[p[0]] for p in links), sum(docs[p] for p in links),
                     hashlib.sha256(text.encode()).hexdigest() if a else ""))
    return [g for _, _, g in out], rows


def test_links_match_brute_force(spark, vocabularies):
    groups, wanted = brute_force(TEXTS)
    docs = spark.createDataFrame([(i % 18, t, 1, "w") for i, t in enumerate(TEXTS)], "doc_id long, text string, batch int, words string").repartition(3)
    got = [tuple(r) for r in alignment.link_support(docs, *vocabularies).collect()]
    assert sorted(got) == sorted((i % 18, *w) for i, w in enumerate(wanted))
    found = {(r.n, tuple((tuple(g.first), tuple(g.second)) for g in r.groups)) for r in alignment.align_texts(
        spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string"), *vocabularies).collect()}
    assert found == {(i, tuple((tuple(a), tuple(b)) for a, b in g)) for i, g in enumerate(groups)}


def test_no_texts(spark, vocabularies):
    assert alignment.link_support(spark.createDataFrame([], "doc_id long, text string"), *vocabularies).collect() == []


def test_every_character_is_cut_as_by_the_library(vocabularies):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    own.encode_special_tokens = True
    letters = [chr(c) for c in range(0x3000) if not 0xD800 <= c < 0xE000]
    texts = [f" a{c}b {c}{c} 1{c} ,{c} {c}" for c in letters]
    wrong = [c for c, t, e in zip(letters, texts, own.encode_batch(texts, add_special_tokens=False)) if vocabularies[0].encoder.encode_ordinary(t) != e.ids]
    assert wrong == []
