"""Finding licence notices in documents.

The lower-case words of a document, without the signs between them, are searched for
stretches whose set of word pairs is similar, by the Dice coefficient, to that of a
known notice.  So line breaks, comment signs and the text around a notice do not
matter.  A stretch is best if it starts and ends with runs of pairs that the notice
has too, so only those are compared.
"""

from __future__ import annotations

import math
import re
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cedolino.llm.license_notices import notices
from cedolino.llm.tables import documents

MIN_DICE = 0.8
TEMPLATES = notices()
BLOCK = 64  # starts or ends of stretches that are ruled out together
FULL_TEXT = 500  # words; longer templates are only compared with documents that are long enough
OTHER = "[^\\\\p{L}\\\\p{N}]"


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with a name for ``value``, which is computed once however often it is used."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _pairs(text: str) -> str:
    """SQL for hashes of the pairs of consecutive words, which are letters and digits."""
    # The one letter that becomes two characters in lower case is replaced before.
    words = f"split(lower(replace({text}, 'İ', 'i')), '{OTHER}+')"
    return _let("ws", words, "transform(slice(ws, 2, size(ws)), (w, i) -> xxhash64(ws[i], w))")


def _blocks(items: str) -> str:
    """SQL that cuts an array into parts of at most ``BLOCK`` items."""
    return f"if(size({items}) = 0, array(), transform(sequence(0, size({items}) - 1, {BLOCK}), i -> slice({items}, i + 1, {BLOCK})))"


def _may_be_similar(min_dice: float) -> str:
    """SQL that is false only if no stretch from a start in ``ks`` to an end in ``ms`` is similar.

    Each of them shares at most what the longest one shares, and has at least the other pairs that
    the shortest one has.  A few stretches are sooner compared than bounded.
    """
    longest = "slice(pairs, at[ks[0]] + 1, greatest(at[ms[size(ms) - 1]] - at[ks[0]] + 1, 0))"
    shortest = "slice(pairs, at[ks[size(ks) - 1]] + 1, greatest(at[ms[0]] - at[ks[size(ks) - 1]] + 1, 0))"
    bound = f"2 * shared / (shared + size(array_except({shortest}, template)) + size(template)) >= {min_dice}"
    return f"(size(ks) * size(ms) <= 4 or {_let('shared', f'size(array_intersect({longest}, template))', bound)})"


def _known(docs: DataFrame, templates: dict[str, list[str]], least: float) -> DataFrame:
    """Templates with their pairs, how many of them a notice has at least, and ``rare``.

    A notice lacks so few pairs that it has one of any ``size - need + 1``; ``rare``
    are the longest, which other texts have least.
    """
    rows = []
    for name, text in [(name, text) for name, own in templates.items() for text in own]:
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = sorted(set(pairwise(words)), key=lambda p: (-len(p[0]) - len(p[1]), p))
        need, most = math.ceil(len(pairs) * least - 1e-9), math.floor((len(words) - 1) / least + 1e-9)
        rows.append((name, pairs, need, most, 0 if len(words) > FULL_TEXT else len(pairs) - need + 1))
    known = docs.sparkSession.createDataFrame(rows, "license string, pairs array<struct<a:string,b:string>>, need int, most int, rare int")
    known = known.selectExpr("license", "transform(pairs, p -> xxhash64(p.a, p.b)) as template", "need", "most", "rare")
    return known.withColumn("rare", F.expr("slice(template, 1, rare)"))


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """One row for each licence notice.

    Rows are ``doc_id``, ``passage`` (how many words stand before it), ``license``,
    ``dice`` and ``notice`` (the text as it stands).  Where similar stretches overlap,
    the one that shares most word pairs with its template counts, then the most similar,
    then the first licence by name.  Null and empty texts have no notices; rows that
    repeat with their ``doc_id`` are searched as one document.
    """
    # If 2 * shared / (own + t) reaches the wanted coefficient, shared is at least t * least
    # and own at most t / least.
    least = min_dice / (2 - min_dice)
    known = _known(docs, templates, least)
    rare = sorted({h for row in known.select("rare").collect() for h in row["rare"]})
    listed = f"array({', '.join(f'{h}L' for h in rare)})"
    own = docs.selectExpr("doc_id", "text", f"{_pairs('text')} as pairs").selectExpr("*", f"array_intersect(pairs, {listed}) as hits")
    similar = "size(pairs) >= need and (size(rare) = 0 or arrays_overlap(hits, rare)) and size(array_intersect(template, pairs)) >= need"
    both = own.join(F.broadcast(known), F.expr(similar)).drop("hits", "rare")

    # Places of shared pairs; from the starts of runs of them, the ends of runs not too far on.
    # A full text may have thousands of both, so they are first compared in blocks.
    at = "filter(transform(pairs, (p, i) -> if(array_contains(template, p), i, -1)), i -> i >= 0)"
    starts = "filter(sequence(0, size(at) - need), k -> (k = 0 or at[greatest(k - 1, 0)] < at[k] - 1) and at[k + need - 1] - at[k] < most)"
    ends = "filter(sequence(ks[0] + need - 1, least(size(at), ks[size(ks) - 1] + most) - 1), m -> m = size(at) - 1 or at[least(m + 1, size(at) - 1)] > at[m] + 1)"
    between = "filter(ms, m -> m >= k + need - 1 and at[m] - at[k] < most)"
    each = f"flatten(transform(ks, k -> transform({between}, m -> struct(at[k] as start, at[m] as stop))))"
    blocks = f"flatten(transform(filter({_blocks('es')}, ms -> {_may_be_similar(min_dice)}), ms -> {each}))"
    stretches = f"flatten(transform({_let('ss', starts, _blocks('ss'))}, ks -> {_let('es', ends, blocks)}))"
    measured = "struct(s.start, s.stop, size(own) as n, size(array_intersect(template, own)) as shared)"
    measured = _let("own", "array_distinct(slice(pairs, s.start + 1, s.stop - s.start + 1))", measured)
    similar = f"filter(transform({_let('at', at, stretches)}, s -> {measured}), s -> 2 * s.shared / (s.n + size(template)) >= {min_dice})"
    found = both.selectExpr("doc_id", "text", "license", "size(template) as t", f"inline({similar})").withColumn("dice", F.expr("2 * shared / (n + t)"))
    tokens = f"regexp_extract_all(text, '[\\\\p{{L}}\\\\p{{N}}]+{OTHER}*', 0)"
    found = found.selectExpr("*", f"start - int(text rlike '^{OTHER}') as passage", f"{tokens} as tokens")
    notice = "regexp_replace(array_join(slice(tokens, passage + 1, stop - start + 2), ''), '\\\\s[^\\\\p{L}\\\\p{N}]*$', '')"
    found = found.selectExpr("doc_id", "xxhash64(text) as version", f"struct(-shared as shared, -dice as dice, license, start, stop, passage, {notice} as notice) as s")

    # Overlapping stretches are grouped, then the best are taken as long as they are apart.
    before = Window.partitionBy("doc_id", "version").orderBy("s.start", "s.stop")
    found = found.withColumn("reached", F.max("s.stop").over(before.rowsBetween(Window.unboundedPreceding, -1)))
    found = found.withColumn("part", F.sum(F.expr("int(coalesce(s.start > reached, true))")).over(before.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.groupBy("doc_id", "version", "part").agg(F.array_sort(F.collect_set("s")).alias("all"))
    apart = "if(exists(kept, k -> k.start <= s.stop and s.start <= k.stop), kept, concat(kept, array(s)))"
    kept = found.selectExpr("doc_id", f"inline(aggregate(all, slice(all, 1, 1), (kept, s) -> {apart}))")
    return kept.selectExpr("doc_id", "passage", "license", "-dice as dice", "notice")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(documents(spark, tables))
