"""The text operators on small rows made up here, odd ones among them, and on labelled data."""

import hashlib
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import fingerprints, html_text, language_id, line_dedup, mixing, near_duplicates, packing, quality_model, quality_rules, toxicity
from encore.llm.boosted_trees import fit_trees
from encore.operators import hot_keys
from encore.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, row_key string, kept string"
LONG = " ".join(f"w{i * i % 977}x{i % 13}" for i in range(3000))
PASSAGE = " ".join(f"shared{i}" for i in range(60))
# Nulls in every column, empty and long texts, equal rows, equal ids, and names that the operators use themselves.
ODD = [
    (1, "a b c\n" + PASSAGE + "\nend one", "en", "s1", 3, 0.5, "k", "x"),
    (2, PASSAGE + "\nother start", "en", "s1", 3, None, "k", None),
    (3, None, None, None, None, None, None, None),
    (None, "no id here at all", "en", None, 1, None, None, None),
    (None, None, None, None, None, None, None, None),
    (4, "", "en", "s2", 0, None, None, None),
    (5, " \n\t ", "en", "s2", 0, None, None, None),
    (6, LONG, "de", "s3", 9, None, None, None),
    (7, LONG, "de", "s3", 9, None, None, None),
    (7, LONG, "de", "s3", 9, None, None, None),
    (7, "same id, other text", "de", "s3", 9, None, None, None),
    (8, LONG + " more", None, "é", 9, None, None, None),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def grams(text):
    w = words_of(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_copies_against_all_pairs(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").where("doc_id < 250")
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    sets = {d: grams(t) for d, t in rows.items()}
    linked = defaultdict(set)
    for a in rows:
        for b in rows:
            if a != b and (rows[a] == rows[b] or sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])):
                linked[a].add(b)
    head = {}
    for d in sorted(rows):
        todo = [d]
        while todo:
            x = todo.pop()
            if x not in head:
                head[x] = d
                todo += linked[x]
    got = near_duplicates.similar_texts(docs).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in got} == {d: (head[d], len(linked[d])) for d in rows}
    assert sum(r["chosen"] for r in got) == len(set(head.values()))

    odd = near_duplicates.similar_texts(odd_docs).collect()
    assert len(odd) == len(ODD)
    by_id = {(r["doc_id"], r["n_links"]): r["class_id"] for r in odd}
    assert by_id[3, 2] == by_id[4, 2] == 3  # null and empty texts are equal
    assert by_id[6, 3] == by_id[8, 3] == 6
    kept = near_duplicates.one_of_each_class(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == 6
    assert near_duplicates.similar_texts(no_docs).count() == 0


def test_blocks_of_a_large_group_find_every_pair(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    base = [f"t{i}" for i in range(60)]
    texts = [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(0, 60, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [grams(t) for t in texts]
    want = [sum(j != i and len(a & b) >= 0.7 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = near_duplicates.similar_texts(docs, similarity=0.7, recall=0.999999).orderBy("doc_id").collect()
    assert [r["n_links"] for r in got] == want


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 9)] + [(7, 7), (3, 2)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(9)}
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_repeated_passages_stay_once(odd_docs, no_docs):
    got = line_dedup.remove_repeated_passages(odd_docs)
    assert got.columns == [*odd_docs.columns, "removed_lines"]
    texts = defaultdict(list)
    for r in got.collect():
        texts[r["doc_id"]].append(r["text"])
    assert texts[1] == [ODD[0][1]] and texts[2] == ["other start"]
    assert texts[6] == [LONG] and sorted(texts[7]) == ["", "", "same id, other text"]
    assert texts[3] == [None] and texts[4] == [""] and texts[8] == [LONG + " more"]
    assert line_dedup.remove_repeated_passages(no_docs).count() == 0


def kept_lines(spark, *docs, min_words=20):
    """What stays of documents whose lines are given as letters; each stands for a line of ten words."""
    rows = [(i, "\n".join(" ".join(f"{x}{k}" for k in range(10)) for x in doc)) for i, doc in enumerate(docs)]
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), min_words).collect()
    return ["".join(line[0] for line in r["text"].split("\n") if line) for r in sorted(got)]


def test_moved_and_parted_lines(spark):
    assert kept_lines(spark, "defabc", "abcxde") == ["defabc", "x"]  # moved blocks too
    assert kept_lines(spark, "defabc", "abcxde", min_words=30) == ["defabc", "xde"]
    assert kept_lines(spark, "ab", "axb") == ["ab", "axb"]  # not side by side
    assert kept_lines(spark, "a", "", min_words=1) == ["a", ""]


def test_passages_that_stand_twice(spark):
    assert kept_lines(spark, "pxyzwxyzq", "uxyzv") == ["pxyzwxyzq", "uv"]
    assert kept_lines(spark, "pxyzq", "uxyzwxyzv") == ["pxyzq", "uwv"]


def test_passage_whose_lines_stand_alone_elsewhere(spark):
    assert kept_lines(spark, "pa", "qb", "rab", "sab") == ["pa", "qb", "rab", "s"]


def test_passage_inside_a_longer_line(spark):
    shared = " ".join(f"Sentence {i} of a passage has these few words." for i in range(7))
    texts = [f"Start.\n{shared}\nEnd.", f"New words first. {shared} And new ones last!\nOther line.", shared.replace("3 of", "3 from")]
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [(r["text"], r["removed_lines"]) for r in got.orderBy("doc_id").collect()] == [
        (texts[0], 0), ("New words first. And new ones last!\nOther line.", 1), ("Sentence 3 from a passage has these few words.", 1)]


def test_common_runs_are_spread():
    found = line_dedup._earliest(np.array([7, 5, 7, 7, 5], np.uint64), np.array([2, 1, 0, 0, 1]))
    assert found.tolist() == [0, 1, 0, 0, 1]
    assert line_dedup._earliest(np.zeros(0, np.uint64), np.zeros(0, int)).tolist() == []


def test_scripts_without_spaces(spark):
    # Made-up text: 24 characters in three sentences, between others.
    shared = "天地玄黄宇宙洪荒。日月盈昃辰宿列张。寒来暑往秋收冬藏！"
    texts = [f"甲乙。{shared}丙丁。", f"云腾致雨。{shared}露结为霜。", shared]
    got = line_dedup.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["text"] for r in got.orderBy("doc_id").collect()] == [texts[0], "云腾致雨。 露结为霜。", ""]


def test_blocks_against_a_plain_search():
    rng = random.Random(8)
    for _ in range(400):
        own, other = ([rng.randrange(9) for _ in range(rng.randrange(14))] for _ in range(2))
        words = {x: x % 3 + 1 for x in range(9)}
        want = set()
        for i in range(len(own)):
            for e in range(i + 1, len(own) + 1):
                if sum(words[x] for x in own[i:e]) >= 6 and any(other[j : j + e - i] == own[i:e] for j in range(len(other))):
                    want |= set(range(i, e))
        arrays = [np.array(x, np.int64) for x in (own, other, [words[x] for x in own], [words[x] for x in other])]
        got = {k for first, end in line_dedup.common_blocks(*arrays, 6) for k in range(first, end)}
        assert got == want, (own, other)


def test_passages_against_all_earlier_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    lines = {}
    for doc_id, text in sorted(docs.collect()):
        found = [x for line in (text or "").split("\n") for x in re.split(r"(?<=[.!?…])[\"')\]]?[ \t]+", line) if x.strip()]
        lines[doc_id] = [" ".join(x.split()).rstrip("\"')]") for x in found]
    known, want = set(), {}
    for doc_id, seq in lines.items():
        runs = {(i, e) for i in range(len(seq)) for e in range(i + 1, len(seq) + 1) if sum(len(x.split()) for x in seq[i:e]) >= 20 > sum(len(x.split()) for x in seq[i : e - 1])}
        want[doc_id] = any(tuple(seq[i:e]) in known for i, e in runs)
        known |= {tuple(seq[i:e]) for i, e in runs}
    got = {r["doc_id"]: r["removed_lines"] > 0 for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert got == want and 0 < sum(got.values()) < len(got)


def test_rule_counts_against_plain_python(spark, odd, odd_docs, no_docs):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    for r in quality_rules.quality_verdicts(docs).collect():
        text = texts[r["doc_id"]] or ""
        w = words_of(text)
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        inside = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = Counter(x for x in text.split("\n") if words_of(x))
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(inside))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert r["base_failed"] == (len(w) < 50 or 100 * len(inside) > 50 * len(w))
        assert not (r["kept"] and r["base_failed"])
    assert quality_rules.quality_verdicts(odd_docs).count() == len(ODD)
    assert quality_rules.quality_verdicts(no_docs).count() == 0


def test_outliers_of_a_group_are_rejected(spark):
    rng = np.random.default_rng(5)
    letters = np.array(list("abcdefghijklmnop"))
    plain = [" ".join("".join(rng.choice(letters, n)) for n in rng.integers(2, 9, 120)) for _ in range(80)]
    rows = [(i, t, "en", "s") for i, t in enumerate(plain)] + [(900 + i, t.replace(" ", "### "), "en", "s") for i, t in enumerate(plain[:9])]
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r["doc_id"] for r in got.where("not kept").collect()) == list(range(900, 909))


def test_outliers_of_small_groups_are_rejected(spark):
    rng = np.random.default_rng(6)
    letters = np.array(list("abcdefghijklmnop"))
    plain = [" ".join("".join(rng.choice(letters, n)) for n in rng.integers(2, 9, 120)) for _ in range(80)]
    rows = [(i, t, "en", f"s{i % 40}") for i, t in enumerate(plain)]
    rows += [(900, plain[0].replace(" ", "### "), "en", "s1"), (901, plain[1].replace(" ", "### "), "fr", "s2"), (902, plain[2] + " end", "fr", "s2")]
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert sorted(r["doc_id"] for r in got.where("not kept").collect()) == [900, 901]


def test_verdicts_against_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet").select("doc_id", "quality")
    judged = quality_rules.document_quality_rules(spark, sf01).where("not base_failed").join(labels, "doc_id")
    kept = dict(judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[1] > 0.99 and kept.get(0, 0) < 0.05


@pytest.mark.parametrize("most_hot", [1, 4, 1000])
def test_values_reach_hot_and_rare_keys(spark, monkeypatch, most_hot):
    monkeypatch.setattr(hot_keys, "MOST_HOT", most_hot)
    keys = [0] * 50 + [1] * 30 + list(range(2, 22)) + [None]
    rows = spark.createDataFrame(list(enumerate(keys)), "i int, k int")
    values = rows.where("k IS NOT NULL").groupBy("k").agg(F.max("i").alias("last"), F.count("*").alias("n"))
    got = hot_keys.join_values(rows, values, "k", "n", rows.count())
    last = {k: i for i, k in enumerate(keys)}
    assert sorted(tuple(r) for r in got.collect()) == sorted((k, i, last[k]) for i, k in enumerate(keys) if k is not None)


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    quality = quality_model.document_quality_scores(spark, sf01).where("held_out").join(labels, "doc_id")
    assert quality.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9
    langs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, sf01).where("held_out").join(langs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95
    toxic = toxicity.document_toxicity(spark, sf01).join(labels.withColumnRenamed("toxic", "label"), "doc_id")
    rates = dict(toxic.groupBy("label").agg(F.avg(F.col("toxic").cast("int"))).collect())
    assert rates[1] > 0.7 and rates[0] < 0.02


def test_learners_take_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (7, 1, 0), (None, 1, 1), (6, None, None)], "doc_id long, quality int, toxic int")
    empty = labels.where("false")
    for docs, n in ((odd_docs, len(ODD)), (no_docs, 0)):
        for known in (labels, empty):
            scores = [r["score"] for r in quality_model.quality_scores(docs, known).collect()]
            assert len(scores) == n and all(0 <= s <= 1 for s in scores)
            chain = toxicity.learn_toxicity(docs, known, ["quality", "toxic"])
            assert toxicity.toxicity_scores(docs, chain, ["quality", "toxic"], ["doc_id"]).count() == n
        found = language_id.identify_languages(docs, language_id.language_samples(docs)).collect()
        assert len(found) == n
        assert {r["lang_pred"] for r in found if r["doc_id"] in (3, 4, 5)} <= {"und"}


def test_nothing_is_toxic_without_examples(spark, tmp_path, odd_docs):
    docs = odd_docs.withColumn("lowered_text", F.lit(1)).withColumn("c0", F.lit("x"))
    for name, labels in (("none", []), ("clean", [(1, 1, 0), (2, 1, 0)]), ("all", [(1, 1, 1)])):
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        left = toxicity.drop_toxic_documents(spark, docs, f"{tmp_path}/{name}")
        assert left.columns == docs.columns and left.count() == len(ODD)


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit_trees(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97


def test_page_text():
    page = """<html><head><title>T</title><script>if (a<b) x("</p>")</script></head><body>
      <header><a href="/">Home</a></header><nav><ul><li>Menu</ul></nav><div class="cookie-x notice">We use cookies, many long cookies</div>
      <main><article><h1>Head&shy;line</h1><p>One &amp; <b>two</b><i>three</i>
      four<p>Five<br>six<ul><li>x<li>y</ul><aside>Side</aside><form>Send</form></article>
      <section class="comments"><p>A reader says a very long thing about all of this, again and again.</section></main>
      <footer>&copy; all rights</footer>"""
    assert html_text.main_text(page) == "Head\xadline One & twothree four Five six x y"
    for odd in (None, "", "<", "<p", "<!-- open", "</div></div>", "<b>" * 2000):
        assert isinstance(html_text.main_text(odd), str)
    assert html_text.main_text("just text, 1 < 2 & 3") == "just text, 1 < 2 & 3"


def test_article_cut_into_sections():
    p = "<p>A paragraph of the article with a good number of words in it.</p>"
    text = " ".join(re.findall(r">(.*?)<", p))
    menu = "<h2>More</h2><ul><li><a href=x>One other page</a><li><a href=y>Another page</a></ul>"
    page = f"<body>{menu}<article><h1>Title</h1><section id=a>{p * 3}</section><section id=b>{p * 2}</section></article>{menu}</body>"
    assert html_text.main_text(page) == " ".join(["Title"] + [text] * 5)
    assert html_text.main_text(f"<body>{menu}<h1>Title</h1><div class=content>{p * 3}</div>{menu}</body>") == " ".join(["Title"] + [text] * 3)


def test_wrappers_of_a_whole_page():
    p = "<p>A paragraph of the article with a good number of words in it.</p>"
    text = " ".join(re.findall(r">(.*?)<", p))
    inner = f"<nav>Menu</nav><div>{p * 3}</div><form>Search here</form><footer>All rights</footer>"
    for page in (f"<body><form id=f>{inner}</form></body>", f"<body class='search page'>{inner}</body>", f"<body><div class=login>{inner}</div></body>"):
        assert html_text.main_text(page) == " ".join([text] * 3)
    assert html_text.main_text(f"<body><div>{p}</div><div class=comments>{p * 20}</div></body>") == text


NAMED_PARTS = ("cookie-banner comment-list user-comments comments-area post-comments site-footer left-sidebar ad-slot related-posts "
               "newsletter-signup share-buttons commentList side_bar_ads masthead").split()


def test_parts_named_in_any_spelling():
    p = "<p>A paragraph of the article with a good number of words in it.</p>"
    text = " ".join(re.findall(r">(.*?)<", p))
    for name in NAMED_PARTS:
        for kind in ("class", "id"):
            page = f"<body><div class=post>{p * 3}<div {kind}='x {name}'>{p.replace('article', 'other part')}</div></div></body>"
            assert html_text.main_text(page) == " ".join([text] * 3), name
    assert html_text.main_text(f"<body><div class='no-sidebar has-comments'>{p}</div></body>") == text
    assert html_text.main_text(f"<body><div class='page-with-menu search-page'>{p * 3}</div></body>") == " ".join([text] * 3)


def test_long_pages_of_open_tags():
    for piece in ("<b", "<b ", "<b x='", "<b><hr>", "<!-- ", "<div><p>", "</", "<li><i>"):
        began = time.process_time()
        html_text.main_text("start " + piece * ((1 << 20) // len(piece) // (1 if ">" not in piece else 8)))
        assert time.process_time() - began < 3, piece


def test_pages_table(spark):
    rows = [(1, "u", "<p>a b</p>"), (None, None, None), (2, "u", "")]
    got = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["text"], r["n_chars"]) for r in got) == [("", 0), ("", 0), ("a b", 3)]


def test_fingerprints_against_plain_python(spark, odd_docs):
    rows = odd_docs.select("text", fingerprints.fingerprint(F.col("text")).alias("f")).collect()
    by_text = {r["text"]: r["f"] for r in rows}
    assert all(r["f"] == by_text[r["text"]] == sorted(set(r["f"])) for r in rows)
    assert [len(by_text[t]) for t in (None, "", " \n\t ")] == [0, 0, 0]
    assert len(by_text["other"] if "other" in by_text else by_text["no id here at all"]) == 1
    assert 0.6 < len(by_text[LONG]) / (len(grams(LONG)) / fingerprints.SCALE) < 1.4
    both = spark.createDataFrame([(LONG, LONG[: len(LONG) // 2]), ("", None), ("a b", "c d")], "a string, b string")
    alike = both.select(fingerprints.containment(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect()
    assert alike[0][0] > 0.95 and alike[1][0] == 1 and alike[2][0] == 0


def test_mix_meets_its_targets(spark, sf01, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    sizes = {(r["doc_id"]): (r["source"], len(words_of(r["text"]))) for r in docs.collect()}
    total = Counter()
    for source, n in sizes.values():
        total[source] += n
    weight = dict(zip(sorted(total), [5, 2, 1] * len(total)))
    target, left = {}, 1.5 * sum(total.values())
    while over := [s for s in total if s not in target and weight[s] * left / sum(weight[x] for x in total if x not in target) > 2 * total[s]]:
        for s in over:
            target[s] = 2 * total[s]
        left = 1.5 * sum(total.values()) - sum(target.values())
    open_weight = sum(weight[x] for x in total if x not in target)
    target |= {s: weight[s] * left / open_weight for s in total if s not in target}
    got = mixing.mix_sources(docs).collect()
    taken = Counter()
    for r in got:
        source, n = sizes[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (n, total[source]) and r["taken"] <= 2 * n
        assert r["target"] == pytest.approx(target[source])
        taken[source] += r["taken"]
    longest = max(n for _, n in sizes.values())
    assert all(abs(taken[s] - target[s]) <= longest / 2 + 1 for s in total)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(docs).collect()))
    assert mixing.mix_sources(odd_docs).count() == len(ODD)
    assert mixing.take_mix(odd_docs).columns == odd_docs.columns
    assert mixing.mix_sources(no_docs).count() == 0


def test_packing_round_trip(odd_docs, no_docs):
    tokenizer = Tokenizer.from_str(packing.tokenizer_definition())
    want = Counter()
    for doc_id, text, *_ in ODD:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            want[doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    got = packing.pack_documents(odd_docs).collect()
    assert Counter(tuple(r[:5]) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(no_docs).count() == 0


def test_best_fit_against_a_plain_search():
    lengths = np.random.default_rng(2).integers(1, 65, 300)
    number, offset = packing.best_fit(lengths, 64)
    room, want = [], np.zeros(300, int)
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room[room.index(min(fits))] -= lengths[i]
        else:
            room.append(64 - lengths[i])
    assert number.max() + 1 == len(room)
    assert sorted(64 - np.bincount(number, lengths).astype(int)) == sorted(room)


def test_edited_text_is_hashed_as_python_does(spark):
    got = spark.createDataFrame([("é𝄞",)], "t string").select(F.sha2(F.encode("t", "UTF-8"), 256)).first()[0]
    assert got == hashlib.sha256("é𝄞".encode()).hexdigest()
