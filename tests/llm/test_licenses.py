import re

import pytest

from cedolino.llm import licenses as module
from cedolino.llm.license_notices import APACHE, APACHE_REST, BSD_CONDITIONS, BSD_NAMES, BSD_REST, MIT_REST, PERMISSION, REDISTRIBUTION
from cedolino.llm.licenses import TEMPLATES, document_licenses, find_licenses
from cedolino.llm.tables import documents
from tests.llm.corpora import odd_texts, rows, table


def pairs(text):
    words = [w for w in re.split(r"[\W_]+", text.lower()) if w]
    return list(zip(words, words[1:], strict=False))


SHORT = {name: own for name, texts in TEMPLATES.items() if (own := [pairs(t) for t in texts if len(t) < 300])}


def best(text):
    """Compare every stretch of a text with every short template."""
    own, found = pairs(text), []
    for name, texts in SHORT.items():
        for template in texts:
            for a in range(len(own)):
                for b in range(a + 1, min(len(own), a + len(template) * 3 // 2) + 1):
                    both = len(set(own[a:b]) & set(template))
                    if (dice := 2 * both / (len(set(own[a:b])) + len(set(template)))) >= 0.8:
                        found.append((-both, -dice, name))
    return min(found, default=None)


def licenses(spark, texts):
    found = [[] for _ in texts]
    for r in sorted(rows(find_licenses(table(spark, texts))), key=lambda r: r["passage"]):
        found[r["doc_id"] - 3].append(r["license"])
    return found


def test_notices_match_comparing_every_stretch(spark):
    texts = [
        "some text\nLICENSED under the apache license version 2.0\nmore", "Licensed under CC-BY 4.0", "İ (all rights reserved) x", "distributed under the MIT license", "rights reserved",
        "x = 1; // released under the GNU general public license, version 2", "is licensed under a Creative Commons Attribution 3.0 License", "licensed to the new public",
    ]
    got = {r["doc_id"]: (r["license"], r["dice"]) for r in rows(find_licenses(table(spark, texts)))}
    want = {i: (found[2], -found[1]) for i, text in enumerate(texts, 3) if (found := best(text))}
    assert got == want and len(got) == 6
    assert rows(find_licenses(table(spark, odd_texts()))) == []


def test_every_license_line_of_the_sample_has_its_name(spark, sf001):
    names = {"the Apache License, Version 2.0": "Apache-2.0", "the MIT License": "MIT", "GNU General Public License, version 3": "GPL-3.0", "CC BY-NC 4.0": "CC-BY-NC-4.0", "All rights reserved": "All-rights-reserved"}
    texts = {r["doc_id"]: r["text"] or "" for r in documents(spark, sf001).collect()}
    want = {(i, name) for i, text in texts.items() for words, name in names.items() if words in text}
    found = rows(document_licenses(spark, sf001))
    assert {(r["doc_id"], r["license"]) for r in found} == want and {name for _, name in want} == set(names.values())
    assert all(r["notice"] in texts[r["doc_id"]] for r in found)


def commented(text, sign, width=12):
    words = text.split()
    lines = [" ".join(words[i : i + width]) for i in range(0, len(words), width)]
    return "\n".join([sign, *(f"{sign} {line}" for line in lines), sign])


def test_notices_in_comments_before_code_and_inside_long_lines(spark):
    gnu = {name: next(t for t in TEMPLATES[name] if "WITHOUT ANY WARRANTY" in t and len(t) < 1000) for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "AGPL-3.0")}
    head = "Copyright (C) 2020 A. Name\n"
    texts = [f"{commented(head + text, '#')}\nimport os\n" for text in gnu.values()]
    texts += [f"/*\n{commented(head + PERMISSION + MIT_REST, ' *')}\n */\nint main() {{}}", f"{commented(APACHE + APACHE_REST, '//')}\npackage x"]
    bsd = REDISTRIBUTION + BSD_CONDITIONS
    texts += [bsd + BSD_REST, bsd + BSD_NAMES + BSD_REST, f"{'word ' * 80}Released under the MIT License. {'more ' * 80}"]
    assert licenses(spark, texts) == [[name] for name in [*gnu, "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MIT"]]


@pytest.mark.parametrize("name", ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0"])
def test_full_texts(spark, name):
    text = max(TEMPLATES[name], key=len)
    assert licenses(spark, [f"before it\n{text}\nafter it"]) == [[name]]


def test_a_full_text_several_times_in_one_document(spark):
    text = max(TEMPLATES["LGPL-2.1"], key=len)
    assert licenses(spark, ["\n\nnext file\n\n".join([text] * 3)]) == [["LGPL-2.1"] * 3]


def test_blocks_leave_out_no_similar_stretch(spark, monkeypatch):
    """Changed words make many runs; blocks of one item rule nothing out."""
    words = (PERMISSION + MIT_REST).split()
    texts = [" ".join("other" if i % every == 0 else w for i, w in enumerate(words)) for every in (7, 9, 12, 20)]
    found = []
    for block in (1, 3, 64):
        monkeypatch.setattr(module, "BLOCK", block)
        found.append(sorted(rows(find_licenses(table(spark, texts))), key=str))
    assert found[0] == found[1] == found[2] and {r["license"] for r in found[0]} == {"MIT"}


def test_empty_table(spark):
    assert rows(find_licenses(table(spark, []))) == []
