"""All credentials here are made up for the tests."""

import hashlib
import random
import re
import time

import numpy as np

from cedolino.llm import secrets
from cedolino.llm.secrets import CharNetwork, candidates, document_secrets, find_secrets, fit, known_secrets, views
from tests.llm.corpora import odd_texts, rows, sentence, table


def plain_spans(text):
    """The known forms, written out with character tests instead of one pattern each."""
    text, found = text or "", []
    for m in re.finditer(r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[1]) >= 6:
            found.append((m.start(), 0, m.end()))
    for kind, letters, least in ((1, "A-Z0-9", 20), (2, "0-9a-f", 24)):
        for m in re.finditer(f"{'AKIA' if kind == 1 else ''}[{letters}]+", text):
            if len(m[0]) >= least:
                found.append((m.start(), kind, m.end()))
    return [(("assign", "access", "hex")[k], a, b) for a, k, b in sorted(found)]


ODD = [
    "password=abc12 token: 'abcdef'", 'API_KEY = "a.b-c/d+e=" apikey=12345', "ſecret=abcdefg toKen=abcdefg", "AKIA" + "A" * 16 + " AKIA" + "B" * 15,
    "é AKIAAKIA" + "9" * 20, "f" * 23 + " " + "0" * 24 + "g" + "a" * 30, "secret=" + "ab12" * 8, "token=tokentoken=abcdefgh", "passwordpassword : x=abcdef",
]


def test_known_forms_in_odd_rows(spark):
    texts = odd_texts() + ODD
    got = rows(find_secrets(table(spark, texts), None))
    assert [[(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in got] == [plain_spans(t) for t in texts]
    assert rows(find_secrets(table(spark, []), None)) == [] and fit(table(spark, [])) is None


def test_network_finds_unannounced_secrets_and_spares_text(spark):
    rng = random.Random(3)
    draw = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    texts = [f"{sentence(rng, 30)} {rng.choice(['password=', 'token: '])}{draw(18)} {sentence(rng, 20)} chapter-{i}-of-book" for i in range(300)]
    network = fit(table(spark, texts))
    docs = table(spark, [f"{sentence(rng, 9)} {draw(18)} {sentence(rng, 9)}" for _ in range(50)] + [f"{sentence(rng, 9)} chapter-{i}-of-book" for i in range(50)])
    found = [len(r["secrets"]) for r in rows(find_secrets(docs, network))]
    assert sum(found[:50]) >= 45 and sum(found[50:]) <= 2


def test_network_learns_from_rare_findings(spark, monkeypatch):
    monkeypatch.setattr(secrets, "SAMPLED_DOCS", 40)
    rng = random.Random(5)
    texts = [f"{sentence(rng, 20)} chapter-{i}-of-book" + (f" password=a1b2c3{i}" if i % 25 == 0 else "") for i in range(500)]
    assert fit(table(spark, texts)) is not None


def test_threshold_keeps_the_wanted_recall_when_secrets_look_like_words():
    rng = np.random.default_rng(2)
    seen, labels = rng.integers(97, 123, (2000, 64)), np.arange(2000) % 5 == 0
    network = CharNetwork.new(rng)
    network.calibrate(seen, labels.astype(int), 0.98)
    reached = network.probabilities(seen) >= network.threshold
    assert reached[labels].mean() >= 0.98 and network.precision == labels[reached].mean()


def test_views_show_whole_candidates_in_one_size():
    for n in (1, 40, 90):
        text = "é" * 5 + "".join(chr(97 + i % 26) for i in range(n)) + " end"
        seen = list(views(text, 5, 5 + n))
        assert {len(v) for v in seen} == {64} and b"".join(v[12:52] for v in seen).rstrip(b"\0").decode() == text[5 : 5 + n]
    assert len(CharNetwork.new(np.random.default_rng(0)).probabilities(np.empty((0, 64), np.int64))) == 0


def test_every_kind_of_string_is_a_candidate():
    strings = ["a" * 50 + "1b2", "QwErTyUiOpAsDf", "p@ss!w0rd#", "Tr0ub4dor&", "x9" * 4, "AbCd+/12=="]
    assert [text[a:b] for text in ["密码a1b2c3d4e5是"] for a, b in candidates(text, [])] == ["a1b2c3d4e5"]
    text = f"see {', '.join(strings)}. Ordinary words, (sentence) ends."
    assert [text[a:b] for a, b in candidates(text, [])] == strings


def test_candidates_leave_out_all_that_overlaps_known_secrets():
    rng = random.Random(4)
    text = " ".join(rng.choice(["token=" + "ab12" * 7, "f" * 30, "zz-98-yy-76", "AKIA" + "Z9" * 10 + "-x", "some"]) for _ in range(400))
    known = known_secrets(text)
    want = [(a, b) for a, b in candidates(text, []) if not any(a < e and s < b for s, e, _ in known)]
    assert list(candidates(text, known)) == want and want


def test_long_texts_full_of_secrets_take_seconds():
    text = "password=a1b2c3d4 other-string-12345 and some more words here " * 80_000
    began = time.monotonic()
    assert sum(1 for _ in candidates(text, known_secrets(text))) == 80_000
    assert time.monotonic() - began < 10


def test_digest_of_known_forms(spark, sf0001):
    for row in rows(document_secrets(spark, sf0001)):
        base = ",".join(s for s in row["spans"].split(",") if s and not s.startswith("model"))
        assert row["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len([s for s in base.split(",") if s])
