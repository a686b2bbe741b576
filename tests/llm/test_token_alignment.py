"""Token alignment, against comparing the byte ranges of all tokens of whole texts."""

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cedolino.llm import token_alignment
from cedolino.llm.encoding import default_tokenizer
from cedolino.llm.tables import documents
from cedolino.llm.token_alignment import align_tokens, aligned_documents
from tests.llm.corpora import odd_texts, rows, table

A, B = default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model")
FIRST, SECOND = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
FIRST.encode_special_tokens = True


def ranges(sizes):
    ends = [sum(sizes[: i + 1]) for i in range(len(sizes))]
    return list(zip([0, *ends], ends, strict=False))


def tokens(text):
    """Ids and byte ranges of both encoders, or None if they do not spell the text."""
    whole = f" {text}".encode()
    encoded = FIRST.encode(f" {text}", add_special_tokens=False)
    starts = [len(f" {text}"[:s].encode()) for s, _ in encoded.offsets]
    # Several tokens may share a character, so their sizes are those of their own signs: one for each byte.
    own = ranges([len(token) for token in encoded.tokens])
    assert all(a >= s for (a, _), s in zip(own, starts, strict=True))
    pieces = SECOND.encode(text, out_type=str)
    spelled = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p[:3] == "<0x" else p.replace("▁", " ").encode() for p in pieces]
    if not text or b"".join(spelled) != whole or own[-1][1] != len(whole):
        return None
    return encoded.ids, own, SECOND.encode(text), ranges([len(p) for p in spelled])


def plain(texts):
    found, pairs = [], Counter()
    for text in texts:
        both = tokens(text) if text else None
        if not both:
            found.append(None)
            continue
        a, at_a, b, at_b = both
        links = [(x, y) for x, (s, e) in zip(a, at_a, strict=True) for y, (t, u) in zip(b, at_b, strict=True) if s < u and t < e]
        pairs.update(links)
        groups, start = [], 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at, strict=True) if start <= s and e <= end) for ids, at in ((a, at_a), (b, at_b))))
            start = end
        found.append((len(a), len(b), groups, links))
    most = Counter()
    for (_, y), n in pairs.items():
        most[y] = max(most[y], n)
    return [
        (len(d), len(e), len(g), len(k), sum(pairs[p] == most[p[1]] for p in k), sum(pairs[p] for p in k), hashlib.sha256(";".join(g).encode()).hexdigest())
        if both and (d := [0] * both[0]) and (e := [0] * both[1]) and (g := both[2]) and (k := both[3]) else (0, 0, 0, 0, 0, 0, "")
        for both in found
    ]


COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned(df):
    return [tuple(r[c] for c in COLUMNS) for r in rows(df)]


@pytest.mark.parametrize("links", [4_000_000, 150])
def test_alignment_matches_comparing_all_tokens(spark, monkeypatch, links):
    monkeypatch.setattr(token_alignment, "RUN_LINKS", links)
    monkeypatch.setattr(token_alignment, "GROUP_CHARS", 500)
    rng = random.Random(6)
    parts = ["the", "antidisestablishment", " ", "  ", "\n", "\t", "\x1c", "　", "\0", "don't", "42", "é́", "中文", "🙂", "<s>", "<0x41>", "<|endoftext|>", ","]
    texts = [t for t in odd_texts() if len(t or "") < 2000]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(150)] + ["a▁b", "▁", "zażółć gęślą"]
    assert aligned(align_tokens(table(spark, texts), A, B)) == plain(texts)


def test_every_document_of_the_sample_has_a_row(spark, sf0001):
    texts = {r["doc_id"]: r["text"] for r in documents(spark, sf0001).collect()}
    found = {r["doc_id"]: r for r in rows(aligned_documents(spark, sf0001))}
    assert found.keys() == texts.keys()
    assert all(r["n_b"] == len(SECOND.encode(texts[i] or "")) for i, r in found.items())


def test_texts_without_tokens_and_an_empty_table(spark):
    assert aligned(align_tokens(table(spark, [None, "", "▁"]), A, B)) == [(0, 0, 0, 0, 0, 0, "")] * 3
    assert rows(align_tokens(table(spark, []), A, B)) == []
