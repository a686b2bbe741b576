import random

import numpy as np
import pytest

from cedolino.llm import ngram_join
from cedolino.llm.components import components
from cedolino.llm.ngram_join import one_of_each_group, similar_groups, similar_pairs
from tests.llm.corpora import odd_texts, rows, sentence, table


def plain_set(text):
    words = [bytes(c + 32 if 65 <= c <= 90 else c for c in w) for w in (text or "").encode().split()]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(docs):
    """Compare all pairs, then follow links."""
    sets = {i: plain_set(t) for i, t in docs}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return [(i, len(sets[i]), group[i]) for i in sorted(sets)]


@pytest.mark.parametrize("shard_bytes", [12_000_000, 9_000])
def test_groups_match_comparing_all_pairs(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(ngram_join, "SHARD_BYTES", shard_bytes)
    rng = random.Random(4)
    texts = odd_texts()
    base = [f"w{i}" for i in range(120)]
    for _ in range(30):  # near copies around the threshold, linked in chains
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(120)] = f"x{rng.randrange(50)}"
        texts.append(" ".join(copy))
    texts += ["One two", "one TWO", "É two", "é two", " ".join(base[:60]), " ".join(base[:58])]
    order = list(range(3, 3 + len(texts)))
    rng.shuffle(order)
    docs = table(spark, texts, order)
    want = expected(list(zip(order, texts, strict=True)))
    assert [tuple(r.values()) for r in rows(similar_groups(docs))] == want
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert [r["doc_id"] for r in rows(kept)] == [i for i, _, group in want if i == group]


def test_repeated_rows_null_ids_and_empty_table(spark):
    text = sentence(random.Random(3), 30)
    got = rows(similar_groups(table(spark, [text, text, text, None], [8, 8, None, 2])))
    assert [(r["doc_id"], r["component_id"]) for r in got] == [(None, None), (2, 2), (8, None), (8, None)]
    assert rows(similar_groups(table(spark, []))) == []


def test_pairs_connect_each_group():
    whole = np.arange(100, dtype=np.uint64)
    sets = [whole, whole[1:], whole[5:], whole[12:], whole + np.uint64(500)]
    pairs = similar_pairs(sets)
    assert {frozenset(p) for p in pairs} <= {frozenset(p) for p in ((0, 1), (0, 2), (1, 2), (2, 3))} and len(pairs) == 3


def test_components_of_long_paths(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    links = [(a, b) for a, b in zip(order, order[1:], strict=False) if order.index(a) != 29] + [(100, 101)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    halves = [min(order[:30]), min(order[30:])]
    assert found == {n: halves[i >= 30] for i, n in enumerate(order) if n not in halves} | {101: 100}


def test_similar_sets_have_an_equal_bucket():
    rng = np.random.default_rng(1)
    for size in [10, 11, 15, 19, 20, 37, 100, 101, 350, 1000]:
        for _ in range(40):
            whole = np.unique(rng.integers(0, 2**64, size, np.uint64))
            differ = 2 * size // 19
            gone = int(rng.integers(0, differ + 1))
            new = rng.integers(0, 2**64, differ - gone, np.uint64)
            other = np.unique(np.concatenate([rng.permutation(whole)[gone:], new]))
            both = len(np.intersect1d(whole, other))
            if 100 * both >= 90 * (len(whole) + len(other) - both) and both < max(len(whole), len(other)):
                assert len(np.intersect1d(ngram_join.bucket_hashes(whole), ngram_join.bucket_hashes(other)))


def test_more_buckets_than_differences():
    for size in [20, 113, 1000, 20_000]:
        count, empty_allowed = ngram_join._bucket_count(size, 90)
        assert count - empty_allowed > 2 * size * 10 // 190


def test_sets_of_distant_sizes_have_an_equal_bucket():
    whole = np.random.default_rng(3).integers(0, 2**64, 130, np.uint64)
    assert len(np.intersect1d(ngram_join.bucket_hashes(whole, 50), ngram_join.bucket_hashes(whole[:100], 50)))


@pytest.mark.parametrize("percent", [80, 90])
def test_sketches_rule_out_unlike_sets_and_no_similar_one(percent):
    rng = np.random.default_rng(percent)
    draw = lambda n: rng.integers(0, 2**63, n, dtype=np.uint64)
    sets, similar = [], []
    for size in [1, 9, 40, 63, 65, 500, 513, 3000] * 3:
        common, spare = draw(size), size * (100 - percent) // percent
        sets += [np.sort(common), np.sort(np.append(common, draw(spare)))]  # as different as similar sets may be
        sets.append(np.sort(np.append(common[: size // 4], draw(size))))  # a quarter is quoted
        similar += [True, True, False]
    found = ngram_join.maybe_similar(np.array([len(s) for s in sets]), [ngram_join.sketch(s) for s in sets], percent)
    assert found[similar].all()
    large = np.array([len(s) > 400 for s in sets]) & ~np.array(similar)
    assert large.any() and not found[large].any()
