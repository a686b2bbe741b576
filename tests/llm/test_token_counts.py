"""Token counts, against encoding each whole text by itself."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cedolino.llm import token_counts
from cedolino.llm.encoding import default_tokenizer
from cedolino.llm.tables import documents
from cedolino.llm.token_counts import TokenCounter, count_tokens, document_tokens
from tests.llm.corpora import odd_texts, rows, table

PATHS = [default_tokenizer(name) for name in ("piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json")]
PARTS = ["the", "The", "a", " ", " ", " ", "  ", "\n", "\t", "\x1c", "▁", "　", ",", "'s", "42", "́", "中", "🙂", "<s>", "<0x41>", "<|endoftext|>"]


def plain(path):
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("path", PATHS)
def test_cut_texts_have_as_many_tokens_as_whole_ones(path):
    counter, whole, before = TokenCounter(path), plain(path), (token_counts.PIECE_CHARS, token_counts.BATCH_BYTES)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(PARTS) | st.text(max_size=3)).map("".join)))
    def check(texts):
        assert counter.counts(iter(texts), len(texts)).tolist() == [whole(t) for t in texts]

    token_counts.PIECE_CHARS, token_counts.BATCH_BYTES = 3, 20
    try:
        check()
    finally:
        token_counts.PIECE_CHARS, token_counts.BATCH_BYTES = before


@pytest.mark.parametrize("path", PATHS)
def test_odd_rows(spark, path):
    texts, whole = odd_texts(), plain(path)
    docs = table(spark, [*texts, "a b"], [*range(3, 3 + len(texts)), None])
    found = [(r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in rows(count_tokens(docs, path))]
    assert found == [(None, 3, whole("a b"))] + [(i, len((t or "").encode()), whole(t)) for i, t in enumerate(texts, 3)]
    assert rows(count_tokens(table(spark, []), path)) == []


def test_every_document_of_the_sample(spark, sf0001):
    whole = plain(PATHS[0])
    want = {r["doc_id"]: whole(r["text"]) for r in documents(spark, sf0001).collect()}
    assert {r["doc_id"]: r["n_tokens"] for r in rows(document_tokens(spark, sf0001))} == want
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in rows(document_tokens(spark, sf0001)))
