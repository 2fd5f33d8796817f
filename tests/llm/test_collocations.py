"""Phrases mined by partitions, against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cabflow.llm import collocations

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def counted(rows, support, most):
    """The same phrases from a table of all phrases."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    out = []
    for lang, count in counts.items():
        frequent = {tuple(p.split(" ")): n for p, n in count.items() if n >= support and " " in p}
        ranked = []
        for phrase, a in frequent.items():
            around = [q for q, n in frequent.items() if n >= a and len(q) > len(phrase)
                      and any(q[i:i + len(phrase)] == phrase for i in range(len(q)))]
            if not around:
                cuts = [(count[" ".join(phrase[:k])], count[" ".join(phrase[k:])]) for k in range(1, len(phrase))]
                score, _, left, right = min((1000 * a * total[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def texts(seed):
    """Made-up texts over few words, with odd ones among them."""
    draw = random.Random(seed)
    words = ["a", "B", "b", "été", "x y", "#1", "de", "en"]
    rows = [("".join(draw.choice(words) + draw.choice((" ", " ", "  ", "\t", ", ", ".", "\n", " \r\n")) for _ in range(draw.randrange(40))),
             draw.choice(("de", "en", None, "und"))) for _ in range(120)]
    return rows + [(None, "de"), ("", None), (" .,; ", "en"), ("a b " * 300, "xx"), ("c d " * 2100, "yy")] + [("b en de a", "de")] * 40


@pytest.mark.parametrize("seed,support,most,part_bytes", [(1, 8, 2000, 16_000_000), (2, 8, 2000, 500), (3, 3, 20, 2000), (4, 60, 2000, 500), (5, 2100, 2000, 500)])
def test_matches_counting(spark, seed, support, most, part_bytes):
    rows = texts(seed)
    frame = spark.createDataFrame(rows, "text string, lang string").selectExpr("1 as count", "text", "lang", "2 as phrase")
    assert sorted(map(tuple, collocations.collocations(frame.repartition(3), support, most, part_bytes).collect())) == counted(rows, support, most)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
