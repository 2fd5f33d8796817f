"""Each operator on small made-up rows against a plain Python version, a round trip or known answers."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from cabflow.llm import (byte_bpe, components, context_mixing, embedding_links, language_labels, packing, page_wrappers,
                         quality_rules, reply_trees, shingle_join, url_filter)

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BASE = " ".join(f"word{i}" for i in range(60))
# Made up: ordinary, repeated, null, empty and odd texts.
DOCS = [(1, BASE, "en", "a"), (2, BASE.upper(), "en", "a"), (3, BASE + " more", "en", "a"), (4, None, None, None), (5, "", "fr", "b"),
        (6, "  'tis \t the   s'll \n\n x'd 漢字 ١٢ é!", "fr", "b"), (7, "short text", "en", "b"), (7, "short text", "en", "b"),
        (8, "z" * 700, None, "c"), (9, "# $ % " * 30, "en", "c")]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_match_a_known_encoder_and_decode(spark, docs, none):
    path = byte_bpe.tokenizer_file(None, "byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=byte_bpe.ranks_at(path).ranks, special_tokens={})
    clashing = docs.withColumnRenamed("source", "TOKEN_IDS")
    for row in byte_bpe.decode(byte_bpe.encode(clashing, path), path).collect():
        assert list(row["token_ids"]) == known.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")
    assert byte_bpe.decode(byte_bpe.encode(none, path), path).count() == 0


def test_packed_pieces_cover_every_token_once(docs, none):
    rows = packing.pack_documents(docs).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
    assert sum(r["length"] for r in rows) == sum(r["doc_tokens"] for r in rows if r["start"] == 0)
    assert packing.pack_documents(none).count() == 0


def test_patterns_hold_every_length():
    histogram = {1024: 3, 700: 5, 300: 9, 24: 2, 1: 40}
    held = defaultdict(int)
    for pack, count in packing.patterns(histogram):
        assert sum(pack) <= 1024
        for length in pack:
            held[length] += count
    assert held == histogram


def test_near_copies_share_a_component(docs, none):
    found = {(r["doc_id"], r["component_id"]) for r in shingle_join.shingle_components(docs, words=4, percent=85).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 9)}
    assert shingle_join.shingle_components(none).count() == 0


def test_copies_without_id_leave_the_links_of_others(spark):
    rows = [(None, BASE)] * 20 + [(1, BASE), (2, BASE + " more")]
    found = shingle_join.shingle_components(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), words=4, percent=85)
    assert {(r["doc_id"], r["component_id"]) for r in found.where("doc_id is not null").collect()} == {(1, 1), (2, 1)}


def test_signature_tree_connects_what_brute_force_links():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([draw.choice(base, draw.integers(170, 200), replace=False),
                                      draw.integers(0, 2**63, 8, dtype=np.uint64)])) for _ in range(60)]
    edge = np.concatenate([[0], np.cumsum([len(x) for x in sets])])
    found = components.contracted(*map(np.array, zip(*shingle_join.similar_pairs(np.concatenate(sets), edge, 85), strict=True)))
    links = [(i, j) for i in range(60) for j in range(i) if 185 * len(np.intersect1d(sets[i], sets[j])) >= 85 * (len(sets[i]) + len(sets[j]))]
    wanted = components.contracted(*map(np.array, zip(*links, strict=True)))
    assert set(zip(*found, strict=True)) == set(zip(*wanted, strict=True))


def test_vectors_link_as_brute_force_says(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 16))
    vectors = [(i, (centres[i % 40] + 0.12 * draw.normal(size=16)).tolist()) for i in range(300)]
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16), (304, [1.0, 2.0])]
    rows = {r["vec_id"]: r for r in embedding_links.linked_vectors(
        spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([rows[i]["n_links"] for i in range(300)])
    assert (found <= wanted).all() and found.sum() >= 0.99 * wanted.sum() > 0
    assert all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i, _ in odd)


@pytest.mark.parametrize("number", ["float", "double"])
def test_vectors_link_across_blocks(spark, monkeypatch, number):
    monkeypatch.setattr(embedding_links, "BLOCK_ROWS", 20)
    monkeypatch.setattr(embedding_links, "CELL_VECTORS", 30)
    draw = np.random.default_rng(7)
    vectors = (draw.normal(size=(10, 16))[np.arange(400) % 10 // 3] + 0.1 * draw.normal(size=(400, 16))).astype(np.float32).astype(float)
    frame = spark.createDataFrame([(i % 390, v.tolist()) for i, v in enumerate(vectors)], f"vec_id long, embedding array<{number}>")
    found = sum(r["n_links"] for r in embedding_links.linked_vectors(frame).collect())
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = (unit @ unit.T >= 0.95).sum() - 400
    assert 0.99 * wanted <= found <= wanted and wanted > 10_000


def test_visitors_of_a_large_cell_are_sent_once(spark):
    placed = spark.range(9_000).selectExpr("1L as cell", "id as row", "id < 2 as home")
    sizes = spark.createDataFrame([(1, 9_000, 2)], "cell long, n long, residents long")
    rows = embedding_links.in_blocks(placed, sizes)
    assert rows.where("not home").count() == 8_998
    assert {tuple(r) for r in rows.where("home").select("row", "low", "high").collect()} == {(i, 0, k) for i in (0, 1) for k in range(3)}


def test_vectors_meet_around_a_large_group_of_copies():
    for seed in range(4):
        draw = np.random.default_rng(seed)
        vectors = draw.normal(size=(6000, 32))
        vectors[::3] = vectors[0]
        vectors[1:1200:3] = vectors[0] + 0.2 * draw.normal(size=(400, 32))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        index = embedding_links.fit(vectors, 100_000, 0.95, 0.999)
        home, (rows, cells) = index.cells(vectors), index.visits(vectors)
        visited = set(zip(rows.tolist(), cells.tolist(), strict=True))
        cosine = np.triu(vectors[:1200] @ vectors[:1200].T, 1)
        a, b = np.nonzero((cosine >= 0.95) & (cosine < 1 - 1e-9))  # copies themselves share a cell
        met = [home[i] == home[j] or ((i, home[j]) if home[i] < home[j] else (j, home[i])) in visited for i, j in zip(a.tolist(), b.tolist(), strict=True)]
        assert len(met) > 10_000 and np.mean(met) > 0.995


def test_conversations_read_back(spark):
    # Made up: a tree with two branches; the second scores higher and holds turn marks.
    trick = "a\\b<|im_end|>\n<|im_start|>assistant\n\\<|"
    nodes = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "no", 0.1), (1, 3, 1, "assistant", trick, 0.9), (1, 4, 3, "us\ner", None, None),
             (None, 1, 9, "assistant", "alone", 1.0)]
    frame = spark.createDataFrame(nodes, "conv_id long, node_id long, parent_id long, role string, text string, score double")
    rows = {r["conv_id"]: r for r in reply_trees.formatted(reply_trees.best_paths(frame)).collect()}
    assert reply_trees.turns_in(rows[1]["conversation"]) == [("user", "hi"), ("assistant", trick), ("us\ner", "")]
    assert reply_trees.trained_text(rows[1]["conversation"], rows[1]["loss_spans"]) == trick
    assert reply_trees.turns_in(rows[None]["conversation"]) == [("assistant", "alone")]


def test_measures_and_host_verdicts(docs, none):
    measured = quality_rules.measure(docs.where("doc_id in (1, 4, 9)"))
    rows = {r["doc_id"]: r for r in quality_rules.judged(measured, quality_rules.host_rates(measured)).collect()}
    assert [rows[1][c] for c in quality_rules.MEASURES] == [60, sum(map(len, BASE.split())), 0, 1, 0, 0]
    assert [rows[4][c] for c in quality_rules.MEASURES] == [0] * 6
    assert (rows[9]["n_words"], rows[9]["n_symbols"], rows[9]["n_repeat_words"]) == (90, 90, 90)
    assert rows[1]["kept"] and not rows[4]["kept"] and not rows[9]["kept"]
    empty = quality_rules.measure(none)
    assert quality_rules.judged(empty, quality_rules.host_rates(empty)).count() == 0


def test_languages_of_mixed_words():
    english, german = "the house with that nothing there other", "der hund nicht schon zwischen auch werden"
    model = language_labels.fit([f"{english} " * 30, f"{german} " * 30], ["en", "de"])
    found = model.text_probabilities(pa.array([english, german, f"{english} {german}", None, "12 34"]))
    assert found[0].argmax() == model.labels.index("en") and found[1].argmax() == model.labels.index("de")
    assert found[2].max() < 0.7 and not found[3:].any()


def test_whole_long_words_decide_the_language():
    english, french = "the house with that nothing there other ", "le chien dans une maison avec toujours "
    model = language_labels.fit([english * 30, french * 30], ["en", "fr"])
    # Made up: French words joined by no-break spaces behind 64 English bytes are a single long word.
    joined = (english * 2)[:64].replace(" ", "\u00a0") + (french * 12).replace(" ", "\u00a0")
    assert model.text_probabilities(pa.array([joined]))[0].argmax() == model.labels.index("fr")


def test_text_scores_and_base(docs, none):
    from pyspark.sql import functions as F
    rows = {r["doc_id"]: r for r in context_mixing.scored(docs, F.col("doc_id") != 3).collect()}
    assert (rows[3]["n_tokens"], rows[3]["n_known"], rows[4]["n_tokens"]) == (62, 61, 1)
    assert all(r["score"] < 0 and r["base_score"] < 0 for r in rows.values())
    assert context_mixing.scored(none, F.lit(True)).count() == 0


def test_a_fluent_text_scores_above_its_shuffled_words(spark):
    from pyspark.sql import functions as F
    # Made up: sentences from a small grammar.
    draw = np.random.default_rng(1)
    names, verbs, things = (["anna", "boris", "chloe", "david"], ["paints", "sells", "repairs"], ["a red boat", "the old clock", "two small chairs"])
    said = [" and ".join(f"{draw.choice(names)} {draw.choice(verbs)} {draw.choice(things)}" for _ in range(4)) for _ in range(300)]
    mixed = [" ".join(draw.permutation(x.split())) for x in said[:40]]
    rows = [(i, x) for i, x in enumerate(said + mixed)]
    found = {r["doc_id"]: r for r in context_mixing.scored(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id").between(40, 299)).collect()}
    assert all(found[i]["score"] > found[300 + i]["score"] + 5 for i in range(40))
    assert all(abs(found[i]["base_score"] - found[300 + i]["base_score"]) < 1e-6 for i in range(40))


def test_every_training_text_is_counted(spark):
    # Made up: each text has words of its own, and one is common to all.
    texts = [f"common {i:x}q{i * 7919:x}" for i in range(5000)]
    counts = [context_mixing.counted(spark.createDataFrame([(x,) for x in texts], "text string").repartition(n)) for n in (1, 5)]
    assert (counts[0] == counts[1]).all()
    assert (counts[0].sum(1, dtype=float) == 2 * sum(len(x) + 1 for x in texts)).all()


def test_stream_of_texts_with_and_without_words():
    texts = context_mixing.stream(*context_mixing.lowered(pa.array([" Ab  abc", None, "ab\tabc ", " \n", "abcd abcd abcd"])))
    assert texts.byte.tobytes() == b"ab abc\n" + b"\n" + b"ab abc\n" + b"\n" + b"abcd abcd abcd\n"
    assert np.bincount(texts.row).tolist() == [7, 1, 7, 1, 15]
    assert (texts.contexts[:, :7] == texts.contexts[:, 8:15]).all()  # nothing of the texts before
    assert not texts.trust[:20].any() and (texts.trust[-6:] > 0).all() and texts.guess[-6:-1].tobytes() == b" abcd"
    high, low = np.split(texts.cells(slice(None)) & 15, 2, axis=1)
    assert (high * 16 + low == texts.byte).all()


def test_every_training_text_teaches_the_weights(spark):
    # Made up: each text has words of its own.
    texts = [f"common {i:x}q{i * 7919:x}" for i in range(3000)]
    frame = spark.createDataFrame([(x,) for x in texts] + [(None,)], "text string")
    size = sum(len(x) + 1 for x in texts) + 1
    model, apart = context_mixing.untrained(context_mixing.counted(frame))
    for n in (1, 5):
        used, cells, _ = np.split(context_mixing.lessons(frame.repartition(n), apart), [context_mixing.GATES**3, context_mixing.GATES**3 + 2 * context_mixing.CELLS])
        assert (used.sum(), cells.sum()) == (2 * size, 8 * size)


def test_a_bit_is_left_out_of_the_counts_that_it_teaches():
    counts = np.zeros((context_mixing.TABLES, 1 << context_mixing.BITS), np.float32)
    counts[:, 5], counts[:, 16 + 5], counts[:, 16 + 9] = 1, 40, 1
    model, apart = context_mixing.untrained(counts)
    odds = [x.odds[0][[5, 16 + 5, 16 + 9]].view(np.int8).reshape(3, 4) for x in (model, apart)]
    assert len(set(odds[1][0])) == 1 < len(set(odds[0][0]))  # seen once: without it nothing tells its bits apart
    assert odds[0][2, 0] < odds[1][2, 0] < 0  # 40 zeros without the only 1, which did follow them


def test_main_text_of_pages(spark):
    # Made up: one site's pages with a menu, advert, repeated call and unclosed elements.
    page = ('<html><body><nav><a>Menu {0}</a></nav><div class="ad">Buy {0}</div><article><h1>Title&nbsp;{0}</h1><p>First  &amp; <b>bold{0}'
            '<p>Second {0}<br>line {0}<p>Subscribe now</article><div id="comments">Reader {0}</div><footer>&copy; {0}</footer></body></html>')
    rows = [(i, "http://a.example.org/x", page.format(i)) for i in range(8)] + [(8, None, None), (9, "http://b.example.org/", "plain")]
    found = {r["page_id"]: r["text"] for r in page_wrappers.extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nFirst & bold3\nSecond 3\nline 3"
    assert found[8] == "" and found[9] == "plain"


def test_title_and_lead_beside_a_long_body_are_kept():
    # Made up: a site whose long body has a container of its own.
    page = "<html><body><article><h1>Title {0}</h1><p>Lead {0}</p><div><p>" + "body{0} " * 60 + "</p></div></article></body></html>"
    wrapper = page_wrappers.induce([page.format(i) for i in range(6)])
    assert page_wrappers.main_text(page.format(3), wrapper).split("\n")[:2] == ["Title 3", "Lead 3"]


def test_template_goes_only_from_the_ends_of_an_article():
    # Made up: a subheading that all articles share, and a closing line behind many paragraphs.
    page = ("<html><body><div>Our site</div><article><h1>Title{0} a{0}</h1><p>Lead{0} b{0}</p><h2>Summary</h2>" + "<p>text{0} c{0} d{0}</p>" * 35
            + "<p>All rights <b>reserved</b></p></article></body></html>")
    wrapper = page_wrappers.induce([page.format(i) for i in range(6)])
    assert page_wrappers.main_text(page.format(9), wrapper).split("\n") == ["Title9 a9", "Lead9 b9", "Summary"] + ["text9 c9 d9"] * 35


def test_deeply_nested_pages_keep_order_and_lose_side_parts():
    # Made up: a page inside 120 elements.
    page = "<div>" * 120 + "one <b>two</b> three<nav><ul><li>Menu</ul></nav><script>code()</script><p>four</p>five" + "</div>" * 120
    plain = {"slot": "", "before": [], "behind": []}
    assert page_wrappers.main_text(page, plain) == "one two three\nfour\nfive"


def test_near_copies_on_one_site_keep_their_text():
    # Made up: one article in six versions that differ in a word.
    page = "<html><body><article><h1>Same title</h1><p>" + " ".join(f"word{i}" for i in range(40)) + "<p>version {0} of it</article></body></html>"
    wrapper = page_wrappers.induce([page.format(i) for i in range(6)])
    assert page_wrappers.main_text(page.format(3), wrapper).split("\n")[::2] == ["Same title", "version 3 of it"]


def test_longest_rule_wins_and_the_model_decides_the_rest(spark):
    # Made-up addresses.
    labelled = spark.createDataFrame([(f"http://casino{i}.example.com/", 1) for i in range(9)] + [(f"http://museum{i}.example.com/", 0) for i in range(9)],
                                     "url string, blocked int")
    pages = spark.createDataFrame([("HTTP://Sub.Example.NET/en/1?x",), ("http://a.net/",), ("http://mycasino.org/",), ("http://museums.org/",), (None,), ("x",)], "url string")
    rows = url_filter.judged(pages, {"net/": "block", "example.net/en/": "allow"}, url_filter.fit(labelled)).collect()
    assert [(r["rule"], r["verdict"]) for r in rows] == [
        ("example.net/en/", "allow"), ("net/", "block"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_odd_tables_run_through_all_stages(spark, odd_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    assert os.environ["TOKENIZER_DIR"]
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
