"""Spelling variants against a plain search over all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

pytest.importorskip("loanpulse.llm")

from loanpulse.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _expected(texts) -> set:
    counts = Counter(w for t in texts for w in spelling.RUN.findall(spelling.lower_ascii(t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if _near(w, x)] for w in words}
    best = {w: min(found, key=lambda x: (-words[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if words[x] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def _texts() -> list[str | None]:
    """Made-up words with every kind of slip at every place, repeated letters, accents and a chain of forms."""
    draw = random.Random(3)
    words = Counter({"aaaaaa": 30, "aaaaaaa": 6, "aaaaab": 5, "Straßen": 40, "strassen": 7, "ÉCOLES": 9, "Écoles": 8, "letters": 200, "lettars": 35, "lettarz": 6, "short": 99, "x" * 3000: 30, "x" * 2999 + "y": 5})
    for word in ("station", "wondering", "acompañado"):
        words[word] += 60
        for at in range(len(word) + 1):
            letter = draw.choice("aeñz")
            for slip in (word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :], word[:at] + word[at + 1 :]):
                words[slip] += draw.choice([5, 5, 6, 14])
    tokens = [w for w, n in words.items() for _ in range(n)]
    draw.shuffle(tokens)
    return [None, "", " 12, -", *("; ".join(tokens[at : at + 400]) for at in range(0, len(tokens), 400))]


@pytest.mark.parametrize("group_words", [spelling.GROUP_WORDS, 4])
def test_variants_match_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    texts = _texts()
    rows = spark.createDataFrame([(t, "other") for t in texts], "text string, word string")
    found = [tuple(r) for r in spelling.spelling_variants(rows).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(found) == len(set(found)) and set(found) == _expected(texts)
    assert ("lettarz", "lettars", "letters", 6, 1, 35) in found


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
