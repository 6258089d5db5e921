"""Every operator on small tables built here, against a brute-force version, an exact round trip or a known result.

All texts, pages, turns and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tallyspark.llm import bpe, chat, decontamination, html_text, line_quality, lm_scoring, ngram_join, repeated_text, toxicity
from tallyspark.llm.arrowtext import text_bytes
from tallyspark.llm.components import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo") for b in ("n", "s", "r", "li", "da", "pe", "é")]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) for _ in range(n))


def documents(spark, texts, first=0):
    rows = [(i + first, t, "xx", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


#: Odd texts that every operator must take: null, empty, white space, one word, many equal words, long.
ODD = [None, "", " \n\t ", "one", "same " * 300, prose(1, 3000)]


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 120) for i in range(12)]
    near = [b.replace(b.split()[50], "changed", 1) for b in base[:4]]
    return [*ODD, *base, *near, base[5], base[5], base[6] + " " + base[7], prose(3, 40) + "\n" + base[8][:400]]


def test_components_join_all_that_links_reach(spark):
    chance = random.Random(4)
    pairs = [(i, i + 1) for i in range(60)] + [(100 + chance.randrange(40), 100 + chance.randrange(40)) for _ in range(30)] + [(7, 7), (None, 3)]
    got = {r["id"]: r["component_id"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert all(got[i] == 0 for i in range(61))
    reach = {i: i for p in pairs if None not in p for i in p}
    for _ in reach:
        for a, b in pairs:
            if a is not None:
                reach[a] = reach[b] = min(reach[a], reach[b])
    assert all(reach[i] == c for i, c in got.items())


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sets_look_for_partners_by_their_first_hashes_unless_one_is_common(spark):
    low = list(range(72))
    rows = [(None, 400), ([24, 71], 400), ([3], 400), (low[:30], 400), ([9], 20), ([5], 20)]
    df = spark.createDataFrame([(i, low[:n], common, n) for i, (common, n) in enumerate(rows)], "i int, low array<long>, common array<long>, n_shingles long")
    got = [r[0] for r in df.orderBy("i").select(ngram_join._keys()).collect()]
    assert got == [low[:24], low[:24], low[:3] + low[4:], low[:24] + low[30:], low[:6], low[:20]]


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for _ in group:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_a_large_group_of_near_copies_is_one_component(spark):
    words = prose(9, 200).split()
    copies = [" ".join([*words[:i], "x", *words[i + 1 :]]) for i in range(0, 200)] * 2
    got = ngram_join.near_duplicates(documents(spark, copies)).select("component_id").distinct().collect()
    assert [r[0] for r in got] == [0]


def test_a_text_is_linked_with_all_that_add_own_words_to_it(spark):
    shared = prose(10, 300)
    longer = [f"{shared} {prose(1000 + i, 95)}" for i in range(600)]
    assert all(4 * len(shingle_set(shared)) >= 3 * len(shingle_set(t)) for t in longer)
    got = ngram_join.near_duplicates(documents(spark, [shared, *longer])).where("component_id <> 0").count()
    assert got == 0


def test_one_of_each_group_of_near_copies_stays_whatever_the_ids(spark):
    a, b, c, d, e = (prose(30 + i, 80) for i in range(5))
    rows = [(1, a), (1, a), (None, a), (2, b), (5, b), (5, c), (None, d), (None, d), (None, d + " more"), (7, e), (7, e + " more"), (8, None), (None, "")]
    kept = ngram_join.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = [(r["doc_id"], r["text"].removesuffix(" more") if r["text"] else r["text"]) for r in kept]
    assert sorted(got, key=str) == sorted([(1, a), (2, b), (5, c), (None, d), (7, e), (8, None), (None, "")], key=str)


def test_suffixes_are_in_order():
    chance = random.Random(5)
    for _ in range(500):
        strings = [bytes(chance.choice(b"abc") for _ in range(chance.randint(0, 14))) for _ in range(chance.randint(1, 4))]
        want = sorted((s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s)))
        assert repeated_text.suffix_order(strings) == [(n, i) for _, n, i in want]


def test_repeated_strings_go_byte_by_byte(spark, texts):
    raw, seen = [(t or "").encode() for t in texts], {}
    for r in raw:
        for i in range(len(r) - 199):
            seen[r[i : i + 200]] = seen.get(r[i : i + 200], 0) + 1
    want = {}
    for number, r in enumerate(raw):
        gone = bytearray(len(r))
        for i in range(len(r) - 199):
            if seen[r[i : i + 200]] > 1:
                gone[i : i + 200] = b"x" * 200
        kept = bytes(b for b, g in zip(r, gone) if not g)
        want[number] = (len(r), len(r) - len(kept), len(re.findall(b"x+", gone)), hashlib.sha256(kept).hexdigest())
    got = {r["doc_id"]: tuple(r)[1:] for r in repeated_text.removal_digests(documents(spark, texts)).collect()}
    assert got == want
    cut = {r["doc_id"]: r["text"] for r in repeated_text.without_repeated_text(documents(spark, texts)).collect()}
    assert cut[0] is None and cut[3] == "one" and len(cut) == len(texts)


def test_benchmark_passages_are_found_with_changed_words(spark):
    item = prose(20, 30)
    changed = item.split()
    changed[7] = changed[19] = "other"
    inside = [prose(21, 50) + " " + item, " ".join(changed) + "\n" + prose(22, 9), prose(23, 200), " ".join(item.split()[:6]), *ODD]
    items = spark.createDataFrame([(5, item), (6, None), (7, "a b"), (None, item)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminations(documents(spark, inside), items).collect()}
    assert got == {(0, 5), (1, 5)}
    left = decontamination.without_contaminated(documents(spark, inside), items)
    assert left.columns == documents(spark, []).columns and left.count() == len(inside) - 2


def test_contaminated_rows_go_whatever_their_ids(spark):
    item, clean = prose(40, 30), prose(41, 30)
    rows = [(None, item), (1, item), (1, clean), (None, clean), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = decontamination.without_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, clean), (None, clean), (2, None)], key=str)


def test_encoding_equals_the_tokenizer(spark):
    path = bpe.word_tokenizer_path()
    chance = random.Random(6)
    parts = ["ab", "É", "9", "!", "<|endoftext|>", "x", "th", "́", "Σ", "'s", "漢字", " ", " "]
    texts = [*ODD, *("".join(chance.choice(parts) for _ in range(n)) for n in (5, 90, 900)), "".join(chance.choice("abcdé") for _ in range(5000))]
    plain = Tokenizer.from_file(path)
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoded = bpe.encode(documents(spark, texts), path)
    assert [r["token_ids"] for r in encoded.orderBy("doc_id").collect()] == want
    decoded = bpe.decode(encoded, path).orderBy("doc_id").collect()
    assert [r["text"] for r in decoded] == [plain.decode(i, skip_special_tokens=False) for i in want]


@pytest.mark.parametrize("budget, history", [(2048, 512), (60, 20), (10, 0)])
def test_chat_windows_read_back_exactly(spark, budget, history):
    rows = [(1, 0, "system", "Be\\ kind"), *((1, i, "user" if i % 2 else "assistant", f"{prose(i, 9)} <|im_end|>\\[INST]") for i in range(1, 12))]
    rows += [(2, 0, "assistant", None), (3, 0, None, ""), (3, 0, None, ""), (None, None, "user", "<</SYS>>\\"), (4, 1, "assistant", "</s>")]
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget, history)
    got = {r["conv_id"]: r for r in chat.conversation_digests(windows).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        loss = "".join(t for role, t in turns if role == "assistant")
        said = "".join(f"{role}\n{t}\n" for role, t in turns)
        assert (got[conv]["n_turns"], got[conv]["loss_chars"]) == (len(turns), len(loss))
        assert got[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    if budget == 60:
        later = windows.where("conv_id = 1 and window > 0").collect()
        assert later and all(r["text"].startswith("<|im_start|>system") and r["n_repeated"] >= 1 for r in later)


def labelled(spark, bad_text, good_text, n=60):
    rows = [(bad_text(i), 1) if i % 3 == 0 else (good_text(i), 0) for i in range(n)]
    return spark.createDataFrame(rows, "text string, label int")


def test_severity_tells_toxic_texts(spark):
    insults = ["zorgle", "frobnik", "blargh"]
    toxic = lambda i: prose(i, 40) + " " + " ".join(random.Random(i).choices(insults, k=1 + i % 7))
    model = toxicity.fit_severity(labelled(spark, toxic, lambda i: prose(i, 40)))
    assert (np.diff(model.cuts) > 0).all()
    got = toxicity.severity(documents(spark, [*ODD, toxic(1001), toxic(1002), prose(1003, 40)]), model).orderBy("doc_id").collect()
    assert [r["toxic"] for r in got] == [False] * 6 + [True, True, False]
    assert toxicity.without_toxic(documents(spark, [toxic(7), "clean"]), model).collect()[0]["text"] == "clean"
    empty = toxicity.fit_severity(spark.createDataFrame([], "text string, label int"))
    assert not toxicity.severity(documents(spark, [toxic(1)]), empty).first()["toxic"]


def test_lines_of_junk_lower_the_quality(spark):
    junk = lambda i: "\n".join(prose(i + k, 12).upper().replace(" ", "!! ") for k in range(3))
    good = lambda i: "\n".join(prose(i + k, 12) + "." for k in range(3))
    sample = spark.createDataFrame([(junk(i), 0) if i % 3 == 0 else (good(i), 1) for i in range(60)], "text string, label int")
    model = line_quality.fit_lines(sample)
    got = line_quality.quality_scores(documents(spark, [good(500), good(600) + "\n" + junk(600), junk(500), *ODD]), model).orderBy("doc_id").collect()
    scores = [r["score"] for r in got]
    assert scores[0] > 0.9 > scores[1] > 0.1 > scores[2] and all(0 <= s <= 1 for s in scores)


def test_marginals_equal_those_over_all_labellings():
    score, stay = np.array([0.3, -1.0, 2.0, 0.5]), np.array([0.4, 0.9])
    weights = np.zeros((4, 2))
    for labels in np.ndindex(2, 2, 2):
        w = np.exp(sum(s for s, y in zip(score, labels) if y) + sum(stay[a] for a, b in zip(labels, labels[1:]) if a == b))
        for i, y in enumerate(labels):
            weights[i, y] += w
    good, _ = line_quality.marginals(score, np.array([0, 3, 4]), stay)
    assert np.allclose(good[:3], weights[:3, 1] / weights[:3].sum(1)) and np.isclose(good[3], 1 / (1 + np.exp(-0.5)))


def word_pairs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return list(zip([None, *words], words))


@pytest.mark.parametrize("frequent", [True, False])
@pytest.mark.parametrize("known", [lm_scoring.KNOWN_PAIRS, 20, 0])
def test_loss_differences_equal_those_of_plain_counts(spark, monkeypatch, known, frequent):
    monkeypatch.setattr(lm_scoring, "KNOWN_PAIRS", known)
    if not frequent:  # every word is in the class of rare ones
        monkeypatch.setattr(lm_scoring, "frequent_words", lambda texts: np.empty(0, np.uint64))
    said, wanted = [*ODD, "abab, Abab " * 9, prose(3, 60), prose(3, 60)], ["abab " * 30, None, prose(4, 50)]
    counts = [[p for t in texts for p in word_pairs(t)] for texts in (wanted, [*said, *said[6:8]])]
    words = [[w for _, w in some] for some in counts]
    vocabulary = set(words[1]) if frequent else set()
    size = len(vocabulary) + lm_scoring.FIRST
    rare = {w for some in words for w in some} - vocabulary

    def loss(some, pair):
        own = [w for _, w in some]
        within = (own.count(pair[1]) + 1) / (sum(w in rare for w in own) + len(rare)) if pair[1] in rare else 1
        some, pair = ([tuple("?" if w in rare else w for w in p) for p in pairs] for pairs in (some, [pair]))
        return class_loss(some, pair[0]) - np.log(within)

    def class_loss(some, pair):
        single = (sum(w == pair[1] for _, w in some) + lm_scoring.PRIOR / size) / (len(some) + lm_scoring.PRIOR)
        return -np.log((some.count(pair) + lm_scoring.PRIOR * single) / (sum(v == pair[0] for v, _ in some) + lm_scoring.PRIOR))

    each = {p: [loss(some, p) for some in counts] for p in set(counts[1])}
    want = [np.mean([each[p] for p in word_pairs(t)], 0) if word_pairs(t) else np.zeros(2) for t in said]
    docs = documents(spark, said)
    docs = docs.union(docs.where("doc_id = 6")).union(docs.where("doc_id = 7").selectExpr("null", "text", "lang", "source", "n_chars"))
    got = lm_scoring.loss_differences(docs, documents(spark, wanted)).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in got] == [None, 0, 1, 2, 3, 4, 5, 6, 6, 7, 8]
    for row in got:
        target, background = want[7 if row["doc_id"] is None else row["doc_id"]]
        assert np.allclose([row["target_loss"], row["background_loss"], row["difference"]], [target, background, target - background])
    assert got[7]["difference"] < 0 < got[9]["difference"]


def test_windows_keep_to_their_budget_in_every_script(spark):
    turns = [(1, i, "user" if i % 2 else "assistant", said * 300) for i, said in enumerate(["漢字", "ไทย", "x", "two words ", "가", "かな"] * 6)]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 2048, 512).collect()
    assert len(windows) > 4 and max(len(re.findall("[漢字ไทยかな]", r["text"])) for r in windows) <= 2048
    counts = spark.createDataFrame([("漢字 ab, c1 " + "d" * 25,), ("",), (None,)], "text string").select(chat.count_tokens(F.col("text"))).collect()
    assert [r[0] for r in counts] == [8, 0, None]


def test_main_text_of_a_page_and_of_a_site_with_a_template(spark):
    page = "<html><nav>Menu</nav><article><h1>A &amp;\n b</h1><p><b>C</b>d<br>e<p>f</article><div class='ad'>buy</div>"
    assert html_text.main_text(html_text.parse(page)) == "A & b Cd e f"
    rows = [(i, f"http://h/{i}", f"<body><div><p>On each page</p></div><div><p>text {i}</p></div></body>") for i in range(8)]
    rows += [(8, None, None), (9, "http://other/", "<body><div><p>On each page</p></div>")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == ("text 3", 6) and got[8] == ("", 0) and got[9] == ("On each page", 12)


def test_all_articles_keep_sections_whose_names_only_sound_like_no_content():
    page = (
        "<div id='menu'>Menu</div><article><div class='entry-header'><h1>A</h1></div><section id='social-history'>b</section>"
        "<div class='social-share'>Share</div><div class='box ad'>buy</div></article><article><p id='notice'>c</p></article>"
    )
    assert html_text.main_text(html_text.parse(page)) == "A b c"


def test_comments_notices_and_sidebars_inside_an_article_go():
    page = (
        "<main><p>a</p><div id='comments' class='comments-area'><article class='comment'>first!</article></div>"
        "<div class='notice'>We moved</div><div class='sidebar-widget'>w</div><h2 id='comments'>b</h2><ol class='comment-list'><li>second</ol>c</main>"
    )
    assert html_text.main_text(html_text.parse(page)) == "a b c"
    assert html_text.main_text(html_text.parse("<article>text</article><article class='comment'>third</article>")) == "text"


def test_odd_quotes_and_tags_without_an_end_cost_no_text_and_little_time():
    assert html_text.main_text(html_text.parse("<p title=it's>one</p><p>two</p><p>don't three</p>")) == "one two don't three"
    assert html_text.main_text(html_text.parse("<p title='a > b' alt=\"it's\">1</p> 2 < 3 <b")) == "1 2 < 3"
    began = time.process_time()
    for part in ("<b>x", "<div>x", "<p>x</i>", "<p a='", "<p ", "<![CDATA[", "<a b=\"", "<li><b>x"):
        html_text.main_text(html_text.parse(part * (200_000 // len(part))))
    assert time.process_time() - began < 8


def test_text_bytes_of_a_slice():
    data, offsets = text_bytes(pa.array(["a", None, "bc", "d"]).slice(1, 2))
    assert bytes(data) == b"bc" and offsets.tolist() == [0, 0, 2]


def test_pipeline_stages_keep_the_columns(spark, data_root):
    source = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns
    assert corpus_pipeline.run(spark, source).count() > 0
