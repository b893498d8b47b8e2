"""Each operator against a plain version of its result, over small and odd rows."""

from __future__ import annotations

import os
import random
import time
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowtriage.llm import byte_bpe, classifier, html_text, line_dedup, near_dedup, packing, quality_rules, sharding, top_k, url_filter
from flowtriage.llm.components import components


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_shards_are_even_and_gapless(spark, odd_docs, no_docs):
    out = sharding.assign_shards(odd_docs, "doc_id", 4).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert len(out) == odd_docs.count() and "class" in out[0].row
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.assign_shards(no_docs, "doc_id", 4).count() == 0


def test_a_new_shard_moves_few_documents():
    counts = {p: 3 for p in range(0, sharding.POSITIONS, 7)}
    total = sum(counts.values())

    def homes(shards):
        return {(p, rank): s for p, a, b, s, _ in sharding.place(counts, shards, slack=0.25) for rank in range(a, b)}

    before, after = homes(10), homes(11)
    assert len(before) == total and max(Counter(after.values()).values()) <= 1.25 * total / 11 + 1
    assert sum(before[k] != after[k] for k in before) < 0.25 * total


def test_repeated_lines_stay_in_the_first_document(odd_docs, no_docs):
    for share in (0.0, 0.001, 1.0):  # settled by minimum, mixed, by sorted runs
        kept = {r.row.doc_id: (r.kept, r.n_dropped) for r in line_dedup.drop_repeated_lines(odd_docs, hot_share=share).collect()}
        assert kept[11] == (["A shared line of text", "own words here", "A shared line of text"], 0)
        assert kept[12] == (["short", "more words"], 1)
        assert kept[4] == kept[5] == ([""], 0)
        assert kept[2] == ([], 1) and len(kept[1][0]) == 1
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_repeated_windows_and_null_texts(odd_docs, no_docs):
    got = {r.doc_id: r for r in quality_rules.judge_documents(odd_docs).collect()}
    assert (got[4].n_words, got[4].base_failed, got[4].kept) == (0, True, False)
    assert got[1].n_words == 300 and got[1].kept
    assert quality_rules.judge_documents(no_docs).count() == 0


def test_thresholds_follow_the_source(spark):
    plain, marked = " ".join(["word", "other", "third", "more"] * 1 + [f"w{i}" for i in range(20)]), "# " * 3
    rows = [(i, f"{plain} {i}" + (marked if s == "code" else ""), "en", s) for i in range(300) for s in ("web", "code")]
    rows += [(9000, plain + " #" * 24, "en", "web")]
    got = quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert [r.doc_id for r in got.filter("not kept").collect()] == [9000]


def test_limits_move_little_with_one_more_document(spark):
    """No size at which a group's own range takes over at once."""
    def highest(n):
        rows = [(i, f"{'word ' * 5}{' '.join(f'w{i}{j}' for j in range(20))}" + " #" * (i % 9 if s == "code" else 0), "en", s)
                for s, size in (("web", 600), ("code", n)) for i in range(size)]
        counted = quality_rules.with_counts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), F.col("text"))
        limits = quality_rules.thresholds(counted.withColumn("base_failed", F.lit(False)))
        return limits.filter("source = 'code'").first().fences.high_symbols_per_word

    few, some, more, many = map(highest, (9, 199, 201, 1500))
    assert few < some < many and abs(more - some) < 0.05 * (many - few)


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs):
    pick, texts = random.Random(3), []
    for group in range(12):  # copies of copies, drifting apart
        words = [f"w{pick.randint(0, 400)}" for _ in range(60)]
        for _ in range(8):
            texts.append(" ".join(words))
            words = list(words)
            words[pick.randrange(60)] = "new"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    home = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            one, two = sorted((home[a], home[b]))
            home = [one if h == two else h for h in home]
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, words=2).collect()}
    assert got == dict(enumerate(home))
    odd = {r.doc_id: r for r in near_dedup.near_duplicates(odd_docs).collect()}
    assert odd[2].component_id == odd[3].component_id == 1 and odd[4].kept and odd[5].kept and odd[None].kept
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_packing_is_gapless_and_tight(spark, odd_docs, no_docs):
    path = tokenizer("word_bpe_49k.json")
    out = packing.pack_documents(odd_docs, path).toPandas().sort_values(["sequence_id", "offset"])
    ends = (out.offset + out["length"])
    assert ((out.offset == 0) | (out.offset == ends.shift())).all() and ends.max() <= 4096
    assert out.sequence_id.nunique() == -(-out["length"].sum() // 4096)
    assert packing.pack_documents(no_docs, path).count() == 0


def test_two_smaller_documents_replace_the_smallest():
    counts = np.zeros(101, np.int64)
    counts[[70, 25, 20, 10]] = 1, 1, 1, 1  # greedy: 70 + 25; better: 70 + 20 + 10
    assert next(packing.fillings(counts)) == (1, {70: 1, 20: 1, 10: 1})


def test_packing_ids_are_the_tokenizers(odd_docs):
    path = tokenizer("word_bpe_49k.json")
    encoder, whole = packing.WordEncoder(open(path).read()), Tokenizer.from_file(path)
    for text in ["It's THE end... (really!) $5 <|endoftext|>", "É́ ßx\tnaïve  ΑΣ Σ.", "", " \n ", "don't,, a1b2***", "KAYSERİ. क़! é, ŉ?"]:
        assert encoder.ids(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_streamed_ids_are_the_tokenizers():
    path = tokenizer("byte_bpe_50k.json")
    bpe, whole, pick = byte_bpe.ByteBPE(open(path).read()), Tokenizer.from_file(path), random.Random(5)
    texts = ["", "  two  spaces \n\n x", "<|endoftext|>a <|endoftext|>", "漢字😀 é", "a" * 9000, "the" * 3000, "=" * 7000]
    texts += ["".join(pick.choice("aeinrst") for _ in range(6000))]
    texts += ["".join(pick.choice("ab \n'sé1.") for _ in range(40)) for _ in range(200)]
    for text in texts:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert list(np.frombuffer(bpe.encode(text), "<u4")) == ids
        assert bpe.decode(bpe.encode(text)) == whole.decode(ids, skip_special_tokens=False)


def test_encoding_keeps_every_row(odd_docs, no_docs):
    path = tokenizer("byte_bpe_50k.json")
    want = Counter((r.doc_id, r.text or "") for r in odd_docs.collect())
    assert Counter((r.doc_id, r.decoded) for r in byte_bpe.encode_documents(odd_docs, path).collect()) == want
    assert byte_bpe.encode_documents(no_docs, path).count() == 0


def test_classifier_learns_and_scores_odd_texts(spark, odd_docs, no_docs):
    good = [(i, " ".join(f"word{(i * j) % 97}" for j in range(50)), 1) for i in range(200)]
    bad = [(1000 + i, "BUY!! " * (20 + i % 7), 0) for i in range(200)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    trees = classifier.train(rows, rows.filter("doc_id % 5 <> 0"))
    scored = rows.filter("doc_id % 5 = 0").select("quality", classifier.quality_score(trees, F.col("text")).alias("score")).collect()
    assert all((r.score >= 0.3) == (r.quality == 1) for r in scored)
    assert odd_docs.select(classifier.quality_score(trees, F.col("text")).alias("s")).filter("s between 0 and 1").count() == odd_docs.count()
    assert len(classifier.train(no_docs, rows).value)


def rule_table(spark, rules):
    return spark.createDataFrame(list(rules), "key string, verdict string")


def test_urls_match_rule_by_rule(spark):
    urls = [None, "", "no scheme", "http://a.org", "http://A.ORG/x", "http://example.org/es/1", "https://m.example.org/en/12?q",
            "https://m.example.org/en/2#a", "http://" + "a." * 2000 + "example.org/es/", "http://x.com/de/", "http://x.com/fr/a", "http://x.com/d", "http://xorg/", "http://x.net/?u=org/"]
    rules = url_filter.RULES
    got = url_filter.judge_urls(spark.createDataFrame([(u, "x") for u in urls], "url string, host string"), rule_table(spark, rules.items())).collect()

    def fits(rule, r):
        host, path = rule.split("/", 1)
        return ("." + r.host).endswith("." + host) and r.path.startswith("/" + path)

    for r in got:
        best = max((k for k in rules if fits(k, r)), key=len, default=None)
        assert (r.rule, r.verdict) == (best, rules.get(best, "allow"))
    assert len(got) == len(urls)


def test_long_and_odd_rule_tables(spark):
    pages = spark.range(3000).select(F.concat(F.lit("https://www.site"), "id", F.lit(".org/a/b")).alias("url"))
    rules = [(f"site{i}.org/{'a/' * (i % 2)}", "block" if i % 2 else "allow") for i in range(0, 3000, 3)]
    odd = [("site0.org/", "block"), ("site3.org/", "allow"), (None, "block"), ("org", "block"), ("site1.org/", None)]
    got = {r.row.url[16:-8]: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rule_table(spark, rules + odd)).collect()}
    listed = {i: (f"site{i}.org/{'a/' * (i % 2)}", "block" if i % 2 or i == 0 else "allow") for i in range(0, 3000, 3)}
    assert got == {str(i): listed.get(i, (None, "allow")) for i in range(3000)}
    assert {(r.rule, r.verdict) for r in url_filter.judge_urls(pages, rule_table(spark, []), "block").collect()} == {(None, "block")}


def test_cascade_is_exact_over_its_keys(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"), "id")
    listed, others = keys.filter("id % 10 = 0"), keys.filter("id % 10 <> 0")
    levels = url_filter.cascade(listed.select("key"), others.select("key"))
    assert len(levels) > 1
    assert keys.filter(url_filter.passes(levels, F.col("key")) != (F.col("id") % 10 == 0)).count() == 0


#: An invented paragraph with none of the stop words.
LONG = "Katten sov hele dagen under bordet mens regnet trommet mot vinduet og ingen kom hjem."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>", ""),
    ("<nav><a href=x>Home</a></nav><header>Site</header><article><h1>T &amp; U</h1><p>One<br>two <b>three</b>\n four"
     "<aside>See also</aside><section class='comments'><p>Nice!</p></section></article><footer>(c)</footer>", "T & U\nOne\ntwo three four"),
    ("<div class='cookie-notice'>We use cookies to improve the page for you and for all of the others.</div>"
     "<p>The first words of the text are in this long paragraph, and it is here to be read by you.</p><p>Short.</p>"
     "<ul><li><a href=a>Link one</a></li></ul>",
     "The first words of the text are in this long paragraph, and it is here to be read by you.\nShort."),
    ("<article><script>if (a<b) {'</p>'}</script><!-- <p>no</p> --><p>1 &lt; 2", "1 < 2"),
    # Long paragraphs without known words, alone and behind a list of links.
    (f"<div><p>{LONG}</p><p>Kort.</p></div>", f"{LONG}\nKort."),
    (f"<ul><li><a href=a>Link</a></li></ul><p>{LONG}</p><ul><li><a href=b>Link</a></li></ul>", LONG),
    ("<ul><li><a href=a>Link</a></li></ul><h1>Short news</h1><p>It rains.</p>", "Short news\nIt rains."),
    ("<article><h1><a href=x>Linked headline</a></h1><p>One</p><ol><li><a href=y>A source</a></li></ol><nav><a href=z>Next</a></nav></article>",
     "Linked headline\nOne\nA source"),
    # Heads without an end.
    ("<html><head><title>A < B</title><style>p {}</style><meta charset=utf-8><body><article>One", "One"),
    ("<head><title>Open<link rel=x><article>One<svg><title>Two</title></svg>", "One"),
    # Furniture words and forms around the page's text, and real furniture beside it.
    (f"<div class='content-sidebar-wrap'><main><p>{LONG}</p></main><div class=sidebar>{LONG}</div></div>", LONG),
    (f"<div class='layout no-sidebar'><p>{LONG}</p><div id=comments>{LONG}</div></div>", LONG),
    (f"<div class='social-page'><article>{LONG}</article><div class=comments><article>Nice!</article></div></div>", LONG),
    (f"<form action=x><nav>Menu</nav><p>{LONG}</p><footer>{LONG}</footer></form>", LONG),
    (f"<article>{LONG}</article><aside><article>{LONG} {LONG}</article></aside>", LONG),
    (f"<p>{LONG} {LONG}</p><form><p>{LONG}</p></form><div class=related><article>{LONG}</article></div>", f"{LONG} {LONG}"),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("tag", ["<div>", "<nav>", "<b class=ad>", "<p>", "</b>"])
def test_time_grows_with_the_page_even_if_no_tag_ends(tag):
    start = time.process_time()
    html_text.main_text(f"{tag}x" * 100_000 + "</i></section>" * 100_000)
    assert time.process_time() - start < 20  # minutes, if each tag looked at all open ones


def test_top_k_matches_all_products(spark):
    pick = np.random.default_rng(1)
    rows = [(i, [float(x) for x in pick.normal(size=8).round(1)]) for i in range(400)]
    rows += [(900, rows[0][1]), (901, None), (902, [float("nan")] * 8), (903, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", top_k.as_integers(F.col("embedding")).alias("vector"))
    held = {r.vec_id: np.array(r.vector) for r in table.collect() if r.vector is not None}
    got = defaultdict(list)
    for r in top_k.search(table, table.filter("vec_id % 50 = 0 or vec_id = 903")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert set(held) == {*range(400), 900, 903} and len(got) == 10
    for q, found in got.items():
        assert found == sorted(((i, int(v @ held[q])) for i, v in held.items() if i != q), key=lambda x: (-x[1], x[0]))[:10]
    assert top_k.search(table.limit(0), table).count() == 0


def test_repeated_queries_get_all_their_neighbours(spark):
    table = spark.createDataFrame([(i, [i, 1]) for i in range(30)], "vec_id long, vector array<bigint>")
    queries = spark.createDataFrame([(0, [1, 0]), (0, [1, 0]), (0, [-1, 0])], table.schema)
    got = [(r["rank"], r.vec_id) for r in top_k.search(table, queries).collect()]
    assert sorted(got) == sorted([(n, 30 - n) for n in range(1, 11)] + [(n, n) for n in range(1, 11)])


def test_sets_differ_in_as_many_shingles_as_parity_bits_at_least():
    pick = np.random.default_rng(5)
    for size in (0, 1, 150, 5_000):
        one, two, both = (pick.integers(0, 2**64, n, np.uint64) for n in (size, size // 3, size))
        a, b = (near_dedup.parities(np.concatenate([x, both])) for x in (one, two))
        bits = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
        assert bits <= len(one) + len(two) and bits % 2 == (len(one) + len(two)) % 2
