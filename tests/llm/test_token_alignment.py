"""Token alignment against whole texts encoded by both tokenizers. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from farebox.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def spans(sizes):
    end, out = 0, []
    for size in sizes:
        out.append((end, end + size))
        end += size
    return out


def by_definition(texts, files):
    """One (n_a, n_b, n_groups, n_links, n_best, count_sum, groups) per text, comparing all tokens with all."""
    a_model, b_model = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_model.encode_special_tokens = True
    letters = {i: t for t, i in a_model.get_vocab().items()}
    found = []
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        assert not a or decoders.ByteLevel().decode([letters[i] for i in a]) == " " + text
        if not text or b"".join(b_bytes) != b" " + text.encode():
            found.append(([], [], [], ""))
            continue
        # Each character of a byte-level entry is one byte.
        at_a, at_b = spans(len(letters[i]) for i in a), spans(map(len, b_bytes))
        links = [(x, y) for x, (s, e) in zip(a, at_a) for y, (t, f) in zip(b, at_b) if s < f and t < e]
        cuts = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups = [(",".join(str(x) for x, (s, e) in zip(a, at_a) if low <= s and e <= cut),
                   ",".join(str(y) for y, (s, e) in zip(b, at_b) if low <= s and e <= cut)) for low, cut in zip([0, *cuts], cuts)]
        found.append((a, b, links, ";".join(map("|".join, groups))))
    counts = Counter(link for _, _, links, _ in found for link in links)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(len(a), len(b), groups.count(";") + bool(groups), len(links), sum(counts[x] == best[x[1]] for x in links),
             sum(map(counts.__getitem__, links)), groups) for a, b, links, groups in found]


@pytest.mark.parametrize("chunk_chars", [1, 400, 4_000_000])
def test_alignment_matches_a_comparison_of_all_tokens(spark, files, chunk_chars):
    rng = random.Random(1)
    words = "the rivers Window unbelievably 12345 naïve 漢字 🙂 don't x=y; </s> <|endoftext|> <0x41> tab\tbed line\nend \r\n".split(" ")
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  b   c \n d\n\n e", "▁x y", "x ▁", "a\x00b", "\x1c \x1f \xa0 　 z", "é ﬁ"]
    texts += ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\n", ""]) for _ in range(rng.randrange(40))) for _ in range(60)]
    texts += ["".join(chr(rng.choice([32, 32, 10, 39, 97, 233, 0x2581, 0x1F600, rng.randrange(33, 3000)])) for _ in range(30)) for _ in range(60)]
    texts += [texts[20], texts[20], "unbelievably naïve " * 400]
    docs = spark.createDataFrame([(None if k == 5 else k % 100, t, 1, "x") for k, t in enumerate(texts)],
                                 "doc_id int, text string, id int, groups string").repartition(3)
    got = sorted(map(tuple, token_alignment.aligned_tokens(docs, *files, chunk_chars=chunk_chars).collect()), key=repr)
    ids = [None if k == 5 else k % 100 for k in range(len(texts))]
    assert got == sorted(((i, *f) for i, f in zip(ids, by_definition(texts, files))), key=repr)


def test_a_very_long_text_is_aligned_whole(spark, files):
    n = 300_000
    docs = spark.createDataFrame([(1, "the " * n + "end"), (2, "the")], "doc_id int, text string")
    got = {r.doc_id: r for r in token_alignment.aligned_tokens(docs, *files).collect()}
    assert (got[1].n_a, got[1].n_b, got[1].n_links, got[1].n_best) == (n + 1,) * 4
    assert (got[1].count_sum, got[2].count_sum) == (n * (n + 1) + 1, n + 1)


def test_no_documents_give_no_rows(spark, files):
    assert token_alignment.aligned_tokens(spark.createDataFrame([], "doc_id int, text string"), *files).collect() == []
