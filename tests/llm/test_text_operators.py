"""Brute-force and round-trip tests of the document operators, on small made-up texts."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strandline.llm import bottom_k_sketch as sketches
from strandline.llm import line_quality, page_text, sequence_packing, source_mix, toxicity_chain
from strandline.llm import token_attribution, warc_archives
from strandline.llm.tokens import default_tokenizer, encoder

DOCS = "doc_id long, text string, source string, extra string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    found = [words(rng, rng.randint(1, 300)) for _ in range(60)]
    for i in range(20):  # near copies
        parts = found[i].split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        found.append(" ".join(parts))
    return found + [None, "", " \n\t", "one", "Ünïcode  spaces here\r\n\n<|endoftext|> 's 12.", found[0], found[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "abc"[i % 3] if i % 7 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id at all here", "a", None), rows[5]], DOCS)


def test_sketches_merge_and_estimate(spark, docs, texts):
    rng = random.Random(1)
    a, b = words(rng, 600), words(rng, 600)
    row = spark.createDataFrame([(a, f"{a} {b}", b)], "a string, ab string, b string").select(
        *(sketches.sketch(F.col(c)).alias(c) for c in ("a", "ab", "b"))).select(
        sketches.resemblance(F.col("a"), F.col("ab")).alias("near"), sketches.containment(F.col("a"), F.col("ab")).alias("inside"),
        sketches.distinct_shingles(F.col("ab")).alias("n"), sketches.resemblance(F.col("a"), F.col("b")).alias("far"),
        sketches.resemblance(sketches.merge(F.col("a"), F.col("b")), F.col("ab")).alias("merged")).first()
    assert row.near == pytest.approx(0.5, abs=0.15) and row.inside > 0.8 and row.far < 0.05 and row.merged > 0.95
    assert row.n == pytest.approx(1196, rel=0.3)
    for r in docs.select("text", sketches.sketch(F.col("text")).alias("s")).collect():
        w = (r.text or "").encode().split()
        assert len(r.s) == min(128, len({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}) if w else 0)


def test_ids_equal_those_of_the_tokenizer(texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(default_tokenizer())
    for t in [*texts, "a <|endoftext|> b", "<|endoftext|><|endoftext|>é <|endoftext|"]:
        assert encoder(default_tokenizer()).ids(t).tolist() == plain.encode(t or "", add_special_tokens=False).ids


def test_packing_is_gapless_and_within_every_capacity(docs):
    pieces = sequence_packing.encode_pieces(docs, default_tokenizer(), 100)
    capacity = sequence_packing.Capacity(tokens=100, documents=3, attention=7_000, rule="dot", weights=(1.0, 0.5, 0.5))
    with pytest.raises(Exception, match="capacity"):
        sequence_packing.pack(pieces, capacity).collect()
    capacity = sequence_packing.Capacity(tokens=100, documents=3, attention=10_000, rule="dot", weights=(1.0, 0.5, 0.5))
    packed = sequence_packing.pack(pieces, capacity).toPandas().sort_values(["sequence_id", "offset"])
    assert len(packed) == pieces.count()
    for _, own in packed.groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() <= 100 and len(own) <= 3 and (own.length ** 2).sum() <= 10_000
    assert sequence_packing.pack(pieces.limit(0), capacity).count() == 0


@pytest.mark.parametrize("rule", token_attribution.RULES)
def test_section_tokens_add_up(docs, rule):
    lines = docs.where("doc_id is not null").distinct().withColumn("borders", token_attribution.line_borders(F.col("text")))
    found = token_attribution.attribute(lines, default_tokenizer(), rule).groupBy("doc_id").agg(
        F.sum("tokens").alias("n"), F.sum("chars").alias("chars"))
    for r in found.join(lines, "doc_id").collect():
        assert r.n == pytest.approx(len(encoder(default_tokenizer()).ids(r.text))) and r.chars == len(r.text or "")


def test_border_tokens_follow_the_rule():
    starts, borders = np.array([0, 4, 8]), np.array([0, 6])
    assert token_attribution.allot(starts, borders, 12, "start").tolist() == [2, 1]
    assert token_attribution.allot(starts, borders, 12, "share").tolist() == [1.5, 1.5]


def test_budgets_are_met_to_the_word(docs):
    rows = source_mix.mix(source_mix.describe(docs), [5.0, 2.0, 1.0], share=1.5).toPandas()
    assert len(rows) == docs.count() and (rows.taken <= 2 * rows["size"]).all()
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own.taken.sum() - own.target.iloc[0]) <= 0.5
        assert own.target.iloc[0] <= 2 * own["size"].sum()
    assert rows.groupby("source", dropna=False).target.first().sum() == pytest.approx(1.5 * rows["size"].sum())
    again = source_mix.mix(source_mix.describe(docs.repartition(5)), [5.0, 2.0, 1.0], share=1.5).toPandas()
    order = ["doc_id", "source", "size", "taken"]
    assert rows[order].sort_values(order).values.tolist().__str__() == again[order].sort_values(order).values.tolist().__str__()


def test_archives_hold_each_payload_once(spark, tmp_path):
    long = "payload with a blank line\r\n\r\nWARC/1.1 and more ü" * 5
    rows = [(3, "http://a/1", long), (1, "http://a/2", long), (2, None, "short"), (4, "http://b", "short"), (5, "x", None),
            (1, "http://a/2", long), (None, "http://c", long)]
    captures = spark.createDataFrame(rows, "key long, uri string, payload string")
    warc_archives.write_archives(warc_archives.find_revisits(captures), f"{tmp_path}/w", "2026-01-01T00:00:00Z")
    back = warc_archives.resolve_revisits(warc_archives.read_archives(spark, f"{tmp_path}/w")).collect()
    assert all(r.intact for r in back)
    assert sorted((r.key or 0, r.record_type, r.original_key or 0) for r in back) == [
        (0, "response", 0), (1, "response", 0), (1, "revisit", 1), (2, "response", 0), (3, "revisit", 1),
        (4, "response", 0), (5, "response", 0)]
    assert {r.payload_digest for r in back if r.key == 3} == {hashlib.sha256(long.encode()).hexdigest()}
    assert {r.payload_bytes for r in back if r.key in (1, 3)} == {len(long.encode())}


def test_page_text_from_markup_and_from_neighbours(spark):
    marked = ("<html><head><title>t</title></head><nav>menu</nav><article><h1>A &amp; B</h1><p>one\n two<b>x</b></p>"
              "<div class='comments'>me too</div><script>var a='</p>'</script></article><footer>f</footer></html>")
    plain = "<div>Site name</div><p>{}</p><p>Write to us</p>"
    rows = [(1, "http://h/a", marked), (2, "http://h/b/1", plain.format("first text")), (3, "http://h/b/2", plain.format("second")),
            (4, "http://g/1", plain.format("alone")), (5, None, None), (6, "http://[", "")]
    got = {r.page_id: r.text for r in page_text.page_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B one twox", 2: "first text", 3: "second", 4: "Site name alone Write to us", 5: "", 6: ""}


def test_pages_that_name_their_article_are_compared_too(spark):
    rows = [(i, f"http://h/{i}", f"<nav>Menu</nav><article><p>Subscribe</p><p>story {i}</p></article>") for i in range(3)]
    rows += [(3, "http://other/1", "<article><p>Subscribe</p></article>"), (4, "http://h/1b", "<div>Subscribe</div><p>note</p>")]
    got = page_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.text, r.n_shared) for r in got} == {
        0: ("Subscribe story 0", 1), 1: ("Subscribe story 1", 1), 2: ("Subscribe story 2", 1), 3: ("Subscribe", 0),
        4: ("Subscribe note", 0)}


@pytest.mark.parametrize("page", [
    "<html><head><title>t</title><body><article><p>the text</article>",
    "<div class='layout with-sidebar'><div class='sidebar'>menu</div><article>the text</article></div>",
    "<form action='/'><input name='state'><main>the text</main><footer>f</footer></form>",
    "<div class='widget'><article>the text</article></div>",
    "<article><h2 id='market-share'>the</h2><p>text</p></article>",
    "<article><p>the<p class='share'>tell a friend<p>text</article>",
    "<article>the text</article><section class='comments'><article>I agree</article></section>",
    "<article><ul><li>the<li class='promo'>buy<li>text</ul><form>subscribe <input></form></article>",
    "<article>the text<div class='site-footer'>f</div></article><header>top</header>"])
def test_articles_survive_what_is_around_them(page):
    blocks = page_text.page_blocks(page)
    most = max(counts for _, counts in blocks)
    assert " ".join(text for text, counts in blocks if counts == most) == "the text"


def test_comparing_neighbours_spans_files_and_keeps_all_columns(spark):
    names = ["host", "place", "path", "blocks", "own", "page", "file", "next_place"]
    rows = [(i, f"http://h/{i:04d}", f"<div>Site</div><p>page {i}</p><div>Imprint</div>", *"abcdefgh") for i in range(60)]
    pages = spark.createDataFrame(rows, f"page_id long, url string, html string, {', '.join(f'{n} string' for n in names)}")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = page_text.page_texts(pages.repartition(7)).orderBy("page_id").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [r.text for r in got] == [f"page {i}" for i in range(60)]
    assert [got[0][n] for n in names] == list("abcdefgh")


def test_a_mix_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "s", "one two", "a", "b", "c") for i in range(4)],
                                 "doc_id long, source string, text string, _id string, _hash string, copies string")
    got = source_mix.mixed_documents(docs, [1.0], share=2.0)
    assert got.columns == docs.columns and got.count() == 8


def test_equal_pieces_get_places_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "PIECES_PER_GROUP", 50)
    pieces = spark.createDataFrame([(1, 60)] * 700 + [(i, i % 100 + 1) for i in range(300)], "doc_id long, length long")
    packed = sequence_packing.pack(pieces, sequence_packing.Capacity(tokens=100)).toPandas()
    assert len(packed) == 1000 and packed.groupby("sequence_id").length.sum().max() <= 100


def test_packing_equals_a_plain_best_fit():
    rng = np.random.default_rng(9)
    for rule in ("norm", "dot"):
        capacity = sequence_packing.Capacity(tokens=50, documents=4, attention=1500, rule=rule, weights=(1.0, 0.2, 0.3))
        limits, weights = capacity.limits(), np.array(capacity.weights)
        lengths = rng.integers(1, 35, 200)
        chosen, _ = sequence_packing.best_fit(lengths, capacity)
        free, want = [], {}
        for i in np.argsort(-lengths, kind="stable"):
            need = np.array([lengths[i], 1, lengths[i] ** 2], float)
            scores = [(-(f * need * weights / limits ** 2).sum() if rule == "dot" else ((f - need) ** 2 * weights / limits ** 2).sum())
                      if (f >= need).all() else np.inf for f in free]
            if not scores or min(scores) == np.inf:
                free.append(limits.copy())
                want[i] = len(free) - 1
            else:
                want[i] = int(np.argmin(scores))
            free[want[i]] -= need
        assert len(set(chosen)) == len(free)


def test_common_subsequence_is_longest():
    rng = random.Random(5)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            table[i + 1][j + 1] = table[i][j] + 1 if a[i] == b[j] else max(table[i][j + 1], table[i + 1][j])
        pairs = page_text.common_subsequence(a, b)
        assert len(pairs) == table[-1][-1] and all(a[i] == b[j] for i, j in pairs)
        assert all(p < q and r < s for (p, r), (q, s) in zip(pairs, pairs[1:]))


def test_marginals_equal_those_of_all_labellings():
    rng = np.random.default_rng(2)
    counts, bonus = np.array([1, 4, 6]), 0.7
    evidence = rng.normal(size=counts.sum())
    odds = line_quality.forward_backward(evidence, counts, bonus)[2]
    at = 0
    for n in counts:
        total, good = 0.0, np.zeros(n)
        for y in itertools.product([0, 1], repeat=int(n)):
            p = np.exp(evidence[at:at + n] @ np.array(y) + bonus * sum(a == b for a, b in zip(y, y[1:])))
            total, good = total + p, good + p * np.array(y)
        assert np.allclose(1 / (1 + np.exp(-odds[at:at + n])), good / total)
        at += n


def test_classifiers_on_documents_they_did_not_see(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    quality = line_quality.document_quality(spark, root).where("held_out").join(labels, "doc_id")
    assert quality.select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    toxic = toxicity_chain.document_toxicity(spark, root).where("held_out").join(
        labels.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    rates = {r.label: r.rate for r in toxic.groupBy("label").agg(F.avg(F.col("is_toxic").cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.75 and rates[0] < 0.02


def test_classifiers_without_labels_and_on_odd_texts(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert line_quality.train(docs, none) is None and toxicity_chain.train(docs, none) is None
    assert line_quality.add_quality(docs, None).count() == docs.count()
    labels = spark.createDataFrame([(i, i % 2, i % 3 % 2) for i in range(60)], "doc_id long, quality int, toxic int")
    scored = toxicity_chain.add_toxicity(line_quality.add_quality(docs, line_quality.train(docs, labels), "extra"),
                                         toxicity_chain.train(docs, labels)).toPandas()
    assert len(scored) == docs.count() and scored.extra.between(0, 1).all()
