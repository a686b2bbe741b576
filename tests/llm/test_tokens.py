"""Token files and packing, against encoding each whole text by itself."""

import os
import zlib

import numpy as np
import pyarrow.fs as fs
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cedolino.llm import token_files
from cedolino.llm.encoding import default_tokenizer, encoder
from cedolino.llm.packing import pack, packed_documents, plan_places, token_pieces
from tests.llm.corpora import odd_texts, rows, table

BYTE, WORD = default_tokenizer("byte_bpe_50k.json"), default_tokenizer("word_bpe_49k.json")


def plain_ids(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.fixture()
def several_tasks(spark):
    """Keeps Spark from putting a small table into one task, and so into one file."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


@pytest.mark.parametrize("path", [BYTE, WORD])
@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(["the", "The", "don't", "'s", " ", "  ", "\n", "\t", "\x1c", " ", ",", ".", "..", "_", "9", "42", "é", "é", "́", "ß", "Σ", "中", "🙂", "<|endoftext|>", "<|startoftext|>", "(a)"]) | st.text(max_size=3)).map("".join))
def test_word_by_word_ids_equal_those_of_the_whole_text(path, text):
    assert encoder(path).ids(text).tolist() == plain_ids(path, text)


def test_token_files_round_trip(spark, scratch, several_tasks):
    texts = odd_texts()
    files = token_files.write_token_files(table(spark, texts), scratch, BYTE, length=16)
    assert files.count() > 1
    want = [[*plain_ids(BYTE, t), 0] for t in texts]
    start = 0
    for row, ids in zip(rows(token_files.read_token_files(files, scratch)), want, strict=True):
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    # The sequences of all files, without padding, are the same stream.
    stream = []
    for file in sorted(files.collect(), key=lambda r: r["part"]):
        sequences = token_files.TokenFile(fs.LocalFileSystem(), file["ids_path"])
        for i in range(-(-file["n_tokens"] // 16)):
            ids, mask = sequences.sequence(i)
            assert len(ids) == len(mask) == 16
            stream += ids[np.array(mask.to_pylist())].tolist()
    assert stream == [i for ids in want for i in ids]


def test_token_files_of_an_empty_table(spark, scratch):
    assert rows(token_files.read_token_files(token_files.write_token_files(table(spark, []), scratch, BYTE), scratch)) == []


def test_pieces_fill_sequences_without_gaps(spark):
    texts, size = odd_texts(), 64
    found = rows(pack(token_pieces(table(spark, texts), WORD, size), size))
    ids_of = {i: [*plain_ids(WORD, t), 1] for i, t in enumerate(texts, 3)}
    rebuilt: dict[int, list[int]] = {}
    for r in found:
        ids = np.frombuffer(r["ids"], "<u2")
        assert len(ids) == r["length"] and r["start"] == len(rebuilt.setdefault(r["doc_id"], [])) == r["piece"] * size
        assert r["ids_crc32"] == zlib.crc32(ids.astype("<u4").tobytes())
        rebuilt[r["doc_id"]] += ids.tolist()
    assert rebuilt == ids_of
    check_places([(r["sequence_id"], r["offset"], r["length"]) for r in found], size)
    assert rows(pack(token_pieces(table(spark, []), WORD), size)) == []


def check_places(places: list[tuple[int, int, int]], size: int) -> None:
    end: dict[int, int] = {}
    for sequence, offset, length in sorted(places):
        assert offset == end.get(sequence, 0)
        end[sequence] = offset + length
    assert max(end.values()) <= size


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), min_size=1))
def test_plan_is_best_fit_of_single_pieces(counts):
    """The plan uses as many sequences as placing the pieces one by one."""
    size = 40
    places = []
    for length, first, end, sequence, each, offset in plan_places(counts, size):
        places += [(sequence + (r - first) // each, offset + (r - first) % each * length, length) for r in range(first, end)]
    assert sorted(length for _, _, length in places) == sorted(length for length, n in counts.items() for _ in range(n))
    check_places(places, size)
    space: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fitting = [s for s in space if s >= length]
            if fitting:
                space.remove(min(fitting))
            space.append((min(fitting) if fitting else size) - length)
    assert len({sequence for sequence, _, _ in places}) == len(space)


def test_special_tokens_and_digests_of_registered_jobs(spark, scratch):
    texts = [*odd_texts(), "a <|endoftext|> b<|endoftext|>", None]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    start = 0
    for row, text in zip(rows(token_files.token_places(spark, scratch)), texts, strict=True):
        ids = np.array([*plain_ids(BYTE, text), 0], "<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for row in rows(packed_documents(spark, scratch)):
        ids = np.array([*plain_ids(WORD, texts[row["doc_id"] - 3]), 1], "<u4")[row["start"] : row["start"] + 4096]
        assert (row["length"], row["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))


def test_default_tokenizer_folder():
    assert os.path.dirname(BYTE) == os.environ["TOKENIZER_DIR"].rstrip("/")
