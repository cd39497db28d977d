"""Each operator against a plain version of what it computes, on small rows made here."""

import hashlib
import json
import os
import sys
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerscope.llm import (
    byte_bpe,
    html_text,
    jobs,
    neighbours,
    packing,
    quality_rules,
    repeats,
    sharding,
    simhash,
    toxicity,
    warc,
    word_bpe,
)
from offerscope.llm.memo import Memo

DOC = "doc_id long, text string, lang string, source string, shard string, score string"
TOKENIZERS = Path(os.environ.get("TOKENIZER_DIR", "tokenizers-are-not-here"))
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS.is_dir(), reason="TOKENIZER_DIR names no folder")


def words(seed, n):
    """Made-up words of four letters."""
    letters = np.random.default_rng(seed).integers(97, 123, (n, 4))
    return " ".join("".join(map(chr, row)) for row in letters)


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, empty and white texts, copies, near copies, repeated rows, shared passages, long texts."""
    long, passage = words(1, 30_000), words(2, 60)
    texts = [None, "", " \n\t ", "one", long, long[:-5] + "x", words(3, 80), words(3, 80), "é ß 日本 " + words(4, 70)]
    texts += [f"{words(10 + i, 20)} {passage} {words(50 + i, 20)}" for i in range(5)]
    texts += ["ab" * 400, "ab" * 130 + words(5, 20), passage + passage]
    cyrillic = words(6, 30).translate({97 + i: 0x430 + i for i in range(26)})
    texts += [f"{words(90 + i, 50)} {cyrillic} {words(100 + i, 50)}" for i in range(4)]
    rows = [(i, t, ("en", None)[i % 2], "src", "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[6], (None, "nameless", None, None, None, None)], DOC)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC)


def test_repeats_equal_those_of_every_window(docs, no_docs):
    rows = docs.select("doc_id", "text").collect()
    windows = Counter(t[i : i + 200] for _, text in rows for t in [(text or "").encode()] for i in range(len(t) - 199))

    def expected(text):
        data, gone = (text or "").encode(), np.zeros(len((text or "").encode()) + 1, bool)
        for i in range(len(data) - 199):
            if windows[data[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        return len(data), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()

    for one_task in (50_000, 2):  # 2: nearly every anchor takes the way of hot ones
        spans = repeats.repeated_spans(docs, 200, one_task).groupBy("row_key")
        spans = spans.agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
        found = docs.withColumn("row_key", repeats.row_key()).join(spans, "row_key", "left")
        found = found.select("doc_id", repeats.remaining(F.col("text"), F.col("spans")).alias("r")).select("doc_id", "r.*")
        got = sorted(((r[0] or -1, *r[1:5]) for r in found.collect()))
        assert got == sorted((i or -1, *expected(t)) for i, t in rows)
    assert repeats.without_repeats(no_docs).count() == 0


def test_near_duplicates_equal_all_pairs(docs, no_docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [simhash.simhash(t or "", 4) & (2**64 - 1) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    least: dict[int, int] = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    found = simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(key, found)) == sorted(
        key((i, f"{p:016x}", least.get(g))) for (i, _), p, g in zip(rows, prints, group)
    )
    assert simhash.near_duplicates(no_docs).count() == 0


def test_links_of_a_large_cell_are_found_in_blocks(spark):
    rng = np.random.default_rng(3)
    base = int(rng.integers(1 << 62))
    near = {base ^ sum(1 << int(b) for b in rng.choice(64, 5, False)) for _ in range(150)}
    near = [p - (1 << 64) if p >> 63 else p for p in near]
    prints = spark.createDataFrame([(p,) for p in near], "print long")
    groups = [
        sorted(simhash.components(simhash.links(prints, 4, block)).groupBy("component").count().collect())
        for block in (50_000, 20)
    ]
    assert groups[0] == groups[1]


def test_shards_are_even_and_rebalancing_moves_little(spark):
    records = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 8).alias("size"))
    records = records.withColumn("slot", sharding.virtual_slot(F.col("doc_id"), slots=512))
    sizes = sharding.slot_sizes(records, 512)
    first = sharding.edit_map(sizes, 6)
    placed = sharding.place(records, first, ["doc_id"]).groupBy("shard")
    shards = placed.agg(F.sum("size").alias("b"), F.count("*").alias("n"), F.max("position").alias("last")).collect()
    assert len(shards) == 6 and all(r.last == r.n - 1 for r in shards)
    assert max(r.b for r in shards) - min(r.b for r in shards) < 0.01 * max(r.b for r in shards)
    grown = sharding.edit_map(sizes, 7, first)
    moved = grown.join(first.select("slot", F.col("shard").alias("old")), "slot").where("shard <> old")
    total, moved_bytes = (df.agg(F.sum("bytes")).first()[0] for df in (grown, moved))
    assert grown.count() == 512 and 0 < moved_bytes < total / 7 * 1.1


def test_binomial_bound_is_exact():
    from math import comb

    for good, risk, error in ((50, 0.1, 0.05), (400, 0.02, 0.01), (10, 0.1, 0.05), (0, 0.1, 0.05)):
        most = quality_rules.most_rejections(good, risk, error)
        tail = [sum(comb(good, i) * risk**i * (1 - risk) ** (good - i) for i in range(k + 1)) for k in range(good + 1)]
        assert most == max((k for k in range(good + 1) if tail[k] <= error), default=-1)


def test_text_counts():
    text = "a b c x a b c\n# $\n\n# $\n  \n"
    assert quality_rules.count_text(text) == (11, 11, 4, 1, 10 - 4, 3)
    assert quality_rules.count_text("") == (0,) * 6


def test_certified_rules_reject_junk_and_keep_good(spark):
    good = [(i, words(i, 60), "en", None, None, None) for i in range(600)]
    junk = [(i, words(i, 60).replace(" ", "### "), "en", None, None, None) for i in range(600, 700)]
    docs = spark.createDataFrame(good + junk, DOC)
    labels = docs.select("doc_id", (F.col("doc_id") < 600).cast("int").alias("quality"))
    measures = quality_rules.measured(docs, F.col("doc_id"))
    cutoffs = quality_rules.certified_cutoffs(measures, labels, false_rejection=0.05)
    kept = {r.doc_id for r in quality_rules.judged(measures, cutoffs).where("kept").collect()}
    assert not kept & set(range(600, 700)) and len(kept) >= 570
    unlabelled = quality_rules.certified_cutoffs(measures, labels.limit(0))
    assert quality_rules.judged(measures, unlabelled).where("kept").count() == 700


def test_cutoffs_keep_their_promise(spark):
    """Made-up measures of 60 languages: good documents overlap with bad ones, and few are labelled."""
    rng = np.random.default_rng(8)
    rows = []
    for stratum in range(60):
        for i in range(500):
            bad = i % 5 == 0
            steps = {r: int(min(rng.exponential(30 if bad and k < 2 else 6), 200)) for k, r in enumerate(quality_rules.RULES)}
            rows.append((stratum * 1000 + i, str(stratum), False, steps, int(not bad)))
    steps = ", ".join(f"{r}: int" for r in quality_rules.RULES)
    table = spark.createDataFrame(rows, f"doc_id long, stratum string, base_failed boolean, steps struct<{steps}>, quality int")
    labels = table.where("doc_id % 1000 < 450").select("doc_id", "quality")
    cutoffs = quality_rules.certified_cutoffs(table.drop("quality"), labels, false_rejection=0.05)
    judged = quality_rules.judged(table, cutoffs).groupBy("stratum").agg(
        F.count_if(F.expr("quality = 1 and not kept")).alias("good"), F.count_if(F.expr("quality = 0 and not kept")).alias("bad")
    )
    rejected = judged.collect()
    # 5% of 400 good documents, with room for those that no label covers.
    assert max(r.good for r in rejected) <= 26 and sum(r.bad > 0 for r in rejected) > 30


def test_maximal_segments_leave_nothing_to_join():
    scores = np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])
    assert toxicity.maximal_segments(scores) == [(0, 0, 4.0), (2, 2, 3.0), (4, 10, 7.0)]
    assert toxicity.maximal_segments(np.array([])) == []


def test_toxic_documents_score_higher(spark, no_docs):
    """The marked word is made up for the test."""
    rows = [(i, words(i, 80) + (" vilest vilest" if i % 5 == 0 else ""), "en", None, None, None) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None, None, None, None, None)], DOC)
    labels = docs.where("doc_id < 400").select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.toxicity.score for r in toxicity.score(docs, model).collect()}
    wrong = [i for i in range(400, 600) if (scores[i] >= 0.3) != (i % 5 == 0)]
    assert len(wrong) <= 4 and 0 <= scores[600] < 0.3
    untrained = toxicity.fit(no_docs, labels.limit(0))
    assert toxicity.score(docs, untrained).where("toxicity.score >= 0.3").count() == 0


@needs_tokenizers
def test_packed_pieces_hold_every_token_once(docs, no_docs):
    vocabulary = (TOKENIZERS / "byte_bpe_50k.json").read_text()
    library = Tokenizer.from_str(vocabulary)
    rows = packing.pack_documents(docs.where("doc_id <> 6"), vocabulary).collect()
    for doc_id, text in docs.where("doc_id <> 6").select("doc_id", "text").collect():
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids == ids[at : at + r.length].tolist()
            at += r.length
        assert at == len(ids)
    used = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 2048
    assert packing.pack_documents(no_docs, vocabulary).count() == 0
    digests = packing.pack_documents(docs.limit(5), vocabulary).select("ids", jobs.ids_crc32(F.col("ids"))).collect()
    assert digests and all(crc == zlib.crc32(np.array(ids, "<u4").tobytes()) for ids, crc in digests)


@needs_tokenizers
def test_long_white_space_is_encoded():
    vocabulary = (TOKENIZERS / "byte_bpe_50k.json").read_text()
    library, ids_of = Tokenizer.from_str(vocabulary), byte_bpe.encoder(vocabulary)
    for white in (" " * 2_000_000, "\n" * 2_000_000, "\xa0 " * 60_000):
        for text in (white, f"a{white}b c", f"a {white}<|endoftext|>{white}#", f"{white}\nb"):
            expected = library.encode(text, add_special_tokens=False).ids
            assert np.array_equal(np.frombuffer(ids_of(text), "<u4"), expected)


def test_memo_stays_below_its_limit():
    memo = Memo(lambda word: word * 2, limit=100_000)
    for i in range(5000):
        assert memo[str(i)] == str(i) * 2
        assert sum(sys.getsizeof(k) + sys.getsizeof(v) for k, v in memo.items()) < memo.bytes <= memo.limit
    assert len(memo["x" * 100_000]) == 200_000 and sys.getsizeof(memo) + memo.bytes < 100_000


@needs_tokenizers
def test_word_encoding_equals_the_library():
    vocabulary = (TOKENIZERS / "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(vocabulary)
    texts = ["", "  ", "ΑΣ İstanbul ǅ", "a<|endoftext|>b <|startoftext|> X<|nope|>", "é  x\x1cy\x85z", "日本語 😀👍🏽"]
    texts += ["don't I'LL 123 4½", "</w> a</w>b", "\0 a\0b", words(1, 300), "a" * 300 + " " + "hello" * 50]
    texts += ["don't <|endoftext|>é" * 9 + " " * i + words(7, 400_000)[i:] for i in (0, 3)]
    bpe = word_bpe.WordBpe(vocabulary)
    for text, ids in zip(texts, bpe.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<i4").tolist() == expected
        assert bpe.decode(expected) == library.decode(expected, skip_special_tokens=False)
    assert len(bpe.ids_of) and bpe.ids_of.bytes <= bpe.ids_of.limit
    assert json.loads(vocabulary)["model"]["end_of_word_suffix"] == word_bpe.WORD_END


@needs_tokenizers
def test_word_ids_and_their_text_are_columns(docs):
    vocabulary = (TOKENIZERS / "word_bpe_49k.json").read_text()
    library = Tokenizer.from_str(vocabulary)
    trip = word_bpe.round_trip(docs.withColumn("given", F.col("text")), vocabulary)
    trip = trip.select(F.col("row.given").alias("text"), "n_tokens", "ids", "decoded")
    for r in trip.withColumn("again", word_bpe.decoded(F.col("ids"), vocabulary)).collect():
        expected = library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.ids, r.n_tokens) == (expected, len(expected))
        assert r.decoded == r.again == library.decode(expected, skip_special_tokens=False)


def test_page_text_is_laid_out():
    page = """<head><title>no</title><body><p>One  <b>two</b><p>three<br>four<ul><li>a<li>b<ol start=3><li>c</ol></ul>
    <div style="display: none">no<p>no</div><script>"</p>no"</script><span hidden>no</span>
    <table><tr><th>name<th>n<tr><td>long one<td>1</table><pre> x\n  y</pre>&amp; end"""
    assert html_text.render(html_text.parse(page)) == (
        "One two\n\nthree\nfour\n\n- a\n- b\n  3. c\n\nname      n\nlong one  1\n\n x\n  y\n\n& end"
    )
    for odd in ("", "<", "<p", "<b" * 5, "</p></p>", "<div>" * 5000 + "x"):
        assert isinstance(html_text.render(html_text.parse(odd)), str)


def text_of(page):
    return html_text.render(html_text.parse(page))


def test_page_text_of_missing_and_empty_pages(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "a" * 100_000)], "page_id long, html string")
    shown = pages.select("page_id", html_text.visible_text(F.col("html")).alias("text"))
    assert {r.page_id: r.text for r in shown.collect()} == {1: None, 2: "", 3: "", 4: "a" * 100_000}
    assert shown.limit(0).count() == 0


def test_table_cells_keep_their_columns():
    wide = "w" * 90
    for page, text in {
        "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
        "<table><tr><td>a<td rowspan=0>b<td>c<tr><td>d<td>e<tr><td>f<td>g</table>": "a  b  c\nd     e\nf     g",
        "<table><tr><td colspan=2 rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e<td>f</table>": "a     b\n      c\nd  e  f",
        f"<table><tr><td>{wide}<td>b<tr><td>long<td>c</table>": f"{wide}\n      b\nlong  c",
        "<table><tr><td>a<table><tr><td>b<td>c<tr><td>d</table>e<td>f</table>": "a b c d e  f",
        "<table></table>x<table><tr><td></table>": "x",
    }.items():
        assert text_of(page) == text


def test_markup_without_end_is_read_once():
    for page, text in {
        "a<p b": "a",
        "a<!b <i>c": "ac",
        'a<b title="x>y': "ay",
        """a<b title = "x>'" c='>'>y""": "ay",
        "a<b c=>y": "ay",
        "a < b": "a < b",
    }.items():
        assert text_of(page) == text


@pytest.mark.parametrize(
    "page",
    [
        "<a " * 60_000,
        "<!" * 60_000,
        "<a b='" * 60_001,
        "<div>" * 40_000 + "</p>" * 40_000 + "x",
        "<p><button>" + "<div>" * 40_000 + "x",
        "<p><table>" + "<div>" * 40_000 + "</p>" * 40_000 + "x",
        "<table><td>" * 20_000 + "x " * 20_000,
        "<ul><li>x" * 20_000,
        "<table>" + "<tr><td rowspan=9999>x" * 20_000,
        "<table><tr><td colspan=1000>" + "x" * 80 + "<td>x" * 3000 + "<tr><td colspan=1000>x<td>x" * 6000,
        "<table><tr>" + "<td>x" * 3000 + ("<tr><td>" + "w" * 9000 + "<td>x" * 2) * 20,
        "<table><tr>" + ("<td>" + "w" * 81 + "<td>" + "x" * 79) * 3000,
    ],
    ids=range(12),
)
def test_page_text_grows_with_the_page(page):
    start = time.process_time()
    assert len(text_of(page)) <= 25 * len(page)
    assert time.process_time() - start < 20  # a second or two; minutes if any step went over the page for each tag


def test_page_text_needs_no_end_of_head():
    for page in (
        "<html><head><title>T</title><p>Text",
        "<head>\n<meta charset=utf-8><style>p {}</style>\n<noscript><img src=x></noscript> Text",
        "<head><link rel=icon><div>Text</div></head>",
    ):
        assert html_text.render(html_text.parse(page)) == "Text"


def test_page_text_is_hidden_by_attributes_alone():
    for page, text in {
        '<body class="home hidden js"><a title="a hidden gem" data-x=hidden>gem</a>': "gem",
        """<p style="backface-visibility: hidden">a<p title='style="display:none"'>b<p STYLE=display:none>no""": "a\n\nb",
        "<p hidden=''>no<p/hidden>no<p style='color: red; visibility : hidden'>no<p>a": "a",
        "Note<textarea rows=2>a &lt;b>\n  c</textarea>end": "Note a <b>\n  c end",
        "Size<select><option>S<option selected>M<option>L</select>end": "Size M end",
        "<select><option disabled>no<optgroup label=no><option>S &amp; T<option>L</select>": "S & T",
        "<select multiple><option>S<option hidden>no<option label=M>no</select>": "S\nM",
    }.items():
        assert html_text.render(html_text.parse(page)) == text


def test_archived_pages_come_back(spark, tmp_path):
    rows = [(3, "http://a/ b", "<p>é"), (1, None, "<p>é"), (2, "http://c", None), (5, "x", ""), (4, "y\r\nz", "<i>\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, str(tmp_path / "archives"))
    assert {r.url for r in index.collect()} == {r[1] for r in rows}
    found = {r.page_id: r for r in warc.read_records(index, str(tmp_path / "archives")).collect()}
    kinds = {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()}
    assert kinds == {
        1: ("response", None, 5), 3: ("revisit", 1, 5), 2: ("response", None, 0), 5: ("revisit", 2, 0), 4: ("response", None, 7)
    }
    assert bytes(found[4].payload) == b"<i>\r\n\r\n"
    one = warc.read_records(index.where("url = 'http://c'"), str(tmp_path / "archives"))
    assert [r.page_id for r in one.collect()] == [2]


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    points[200:300] = points[100]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10, block=400, query_block=30).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    assert set(by_query) == set(range(0, 1500, 20))
    hits = 0
    for q, got in by_query.items():
        scores = (points * points[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:10]
        hits += len(set(best) & set(got))
    assert hits >= 0.95 * 10 * len(by_query)
    assert by_query[220][:5] == [100, 200, 201, 202, 203] or points[220] @ points[220] < max(points @ points[220])
