"""Spelling variants, against comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cabflow.llm import spelling_variants

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, letters, count):
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)))
    n = {w: c for w, c in n.items() if len(w) >= letters and c >= count}
    around = {w: [x for x in n if near(w, x)] for w in n}
    form = {}
    for w in n:
        best = min(around[w], key=lambda x: (-n[x], x), default=None)
        if best and n[best] >= 2 * n[w]:
            form[w] = best
    def root(w):
        return root(form[w]) if w in form else w
    return sorted((w, form.get(w) or "", root(w), n[w], len(around[w]), n[form[w]] if w in form else 0) for w in n)


@pytest.mark.parametrize("leaf,seed", [(8192, 1), (20, 2), (3, 3)])
def test_matches_all_pairs(spark, monkeypatch, leaf, seed):
    monkeypatch.setattr(spelling_variants, "LEAF", leaf)
    draw = random.Random(seed)
    # Made-up words of few letters, so that many are near each other, and misspelt ones.
    words = ["".join(draw.choice("abcéüßZ") for _ in range(draw.randrange(3, 9))) for _ in range(300)] + ["aaaaaaa" * 20, "aaaaaaa" * 20 + "b"]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(300)] + [0.1] * 2, k=60)) + draw.choice(("", "-", "1Ā")) for _ in range(100)]
    texts += [None, "", "123 !", "x" * 5 + "×" + "一" + "aaaaa"]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(4)
    found = spelling_variants.spelling_variants(table, 4, 2).collect()
    assert sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in found) == expected(texts, 4, 2)


def test_no_texts(spark):
    assert spelling_variants.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
