"""Operators on training text against plain Python versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sitekpi.llm import decontamination, language_id, line_dedup, ngram_join, packing, page_text, quality_rules, repeats, token_counts, tokenizing, url_filter
from sitekpi.llm.arrow import add_columns

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, _text int, length string"


def made_up(seed: int, words: int, vocabulary: int = 900) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Nulls, blanks, copies, near copies, a long text and shared lines; the two last columns clash with working names."""
    base = made_up(1, 300)
    shared = "\n  A line that many texts SHARE \n"
    near = base.replace(base.split()[150], "changed", 1)
    found = [None, "", " \n\t ", "one", "two words", base, base, near, made_up(2, 30_000), "é ü <|endoftext|>  x  y \n\n z"]
    return found + [made_up(10 + i, 80) + shared + made_up(50 + i, 5) for i in range(12)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, "a", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name: str, text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids


def test_token_counts(docs, texts, empty):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json")).collect()}
    for i, t in enumerate(texts):
        n = len(library_ids("byte_bpe_50k.json", t))
        assert got[i] == (len((t or "").encode()), n, n > 512)
    assert token_counts.count_tokens(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def test_packing(docs, texts, empty):
    rows = packing.pack_documents(docs.union(docs.limit(1)), tokenizer("word_bpe_49k.json"), max_tokens=512).collect()
    at = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)
        at[r.sequence_id] = r.offset + r.length
    assert max(at.values()) <= 512
    for i, t in enumerate(texts):
        wanted = len(library_ids("word_bpe_49k.json", t)) + 1
        assert sum(r.length for r in rows if r.doc_id == i) in (wanted, 2 * wanted)
    assert packing.pack_documents(empty, tokenizer("word_bpe_49k.json")).count() == 0


def test_packed_pieces_hold_the_library_ids(docs, texts):
    import numpy as np

    rows = packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), max_tokens=512).collect()
    for i, t in enumerate(texts):
        ids = np.array([*library_ids("word_bpe_49k.json", t), 1], "<u4")
        wanted = [(k, s, len(ids[s : s + 512]), zlib.crc32(ids[s : s + 512].tobytes())) for k, s in enumerate(range(0, len(ids), 512))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i) == wanted
    room = []  # plain best fit, longest piece first
    for length in sorted((r.length for r in rows), reverse=True):
        fits = [k for k, free in enumerate(room) if free >= length]
        if fits:
            room[min(fits, key=room.__getitem__)] -= length
        else:
            room.append(512 - length)
    assert len({r.sequence_id for r in rows}) <= len(room)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_as_the_whole_text(name):
    with open(tokenizer(name), encoding="utf-8") as f:
        definition = f.read()
    rng = random.Random(3)
    letters = "aàßÿÀÞÕ÷×µªºéÈ.,'! \n\t\r\xa0\xad\u0301İıſKΣσς﷽9Éœ一"
    found = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 50))) for _ in range(3000)]
    found += ["Déjà vu.\nNext line, ÜBER all.\n", "\nstart", "a \nb", "a\n\nb", "x" * 5000]
    for remember in (0, 10**9):
        encoder = tokenizing.PieceEncoder(definition, lengths_only=True, remember=remember)
        counts = [0] * len(found)
        for part in tokenizing.encoded_slices(encoder, found):
            for i, n in part:
                counts[i] += n
        assert counts == [len(e.ids) for e in encoder.tokenizer.encode_batch(found, add_special_tokens=False)]


def test_plan_uses_every_document_once():
    import numpy as np

    counts = np.bincount(np.random.default_rng(0).integers(1, 257, 40_000), minlength=257)
    used = Counter()
    for parts, n in packing.plan_packing(counts, 256):
        assert sum(parts) <= 256 and n > 0
        for p in parts:
            used[p] += n
    assert all(used[n] == counts[n] for n in range(1, 257))


def test_shared_lines(docs, texts, empty):
    key = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\x0c\r"))
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} - {""})
    cleaned = line_dedup.drop_repeated_lines(docs)
    assert cleaned.columns[:6] == docs.columns
    for r in cleaned.collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if seen[key(x)] < 10]
        assert (r.text, r.n_lines, r.n_dropped, r["_text"]) == ("\n".join(kept), len(lines), len(lines) - len(kept), 1)
    assert sum(r.n_dropped for r in cleaned.collect()) == 12
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_near_duplicates(docs, texts, empty):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall((t or "").lower())
        n = len({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}) if w else 0
        assert got[i] == (n, 5 if i in (5, 6, 7) else i)
    assert ngram_join.near_duplicates(empty).count() == 0


def test_edited_copies_are_linked_as_by_comparing_all(spark, monkeypatch):
    """Made-up copies of two texts with up to six changed words each: many are close, but not similar."""
    monkeypatch.setattr(ngram_join, "TILE", 3000)  # several blocks even for these few texts
    rng = random.Random(4)
    texts = []
    for i in range(120):
        words = made_up(i % 2, 110).split()
        for k in range(rng.randrange(7)):
            words[rng.randrange(len(words))] = f"edit{i}-{k}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    least = list(range(len(texts)))
    links = [(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for a, b in links:
        low, high = sorted((least[a], least[b]))
        least = [low if x == high else x for x in least]
    assert 2 < len(set(least)) < len(texts)
    got = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(least))


def test_repeated_strings(docs, texts, empty):
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    for r in repeats.remove_repeats(docs).collect():
        b = data[r.doc_id]
        covered = set()
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                covered.update(range(i, i + 200))
        assert sum(s.end - s.start for s in r.spans) == len(covered)
        assert r.kept_sha256 == hashlib.sha256(bytes(x for i, x in enumerate(b) if i not in covered)).hexdigest()
    assert repeats.remove_repeats(empty).count() == 0


def test_quality_counts_and_outliers(spark, docs, texts, empty):
    for r in quality_rules.judge_quality(docs).collect():
        t = texts[r.doc_id] or ""
        w = WORD.findall(t)
        seen = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {j for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    plain = [(i, made_up(i, 60 + i % 90, 5000), "en", "a") for i in range(300)]
    junk = [(1000 + i, made_up(i, 100, 5000).replace("x", "$$#"), "en", "a") for i in range(60)]
    judged = quality_rules.judge_quality(spark.createDataFrame(plain + junk, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(300))
    assert quality_rules.judge_quality(empty).count() == 0


def test_least_determinant_against_many_random_starts(spark, monkeypatch):
    """Made-up points: three groups with a third of outliers each, one of them close together."""
    import numpy as np

    monkeypatch.setattr(quality_rules, "FLOORS", {"a": 1e-3, "b": 1e-3, "c": 1e-3})
    rng = np.random.default_rng(2)
    groups = {}
    for g, far in (("one", 3.0), ("two", 0.01), ("few", 2.0)):
        n = 10 if g == "few" else 60
        good = rng.normal(size=(2 * n, 3)) @ np.array([[1, 0.8, 0], [0, 0.5, 0.2], [0, 0, 0.3]])
        groups[g] = np.concatenate([good, 8 + far * rng.normal(size=(n, 3))])
    rows = [(g, *map(float, x)) for g, xs in groups.items() for x in xs]
    found = quality_rules.least_determinant(spark.createDataFrame(rows, "_group string, a double, b double, c double"), ["a", "b", "c"], most_steps=20)
    for r in found.collect():
        x = groups[r._fit]
        size = int(np.ceil(quality_rules.CORE_SHARE * len(x)))
        best = (np.inf, None)
        for _ in range(300):
            core, last = x[rng.choice(len(x), 5, replace=False)], np.inf
            while True:
                spread = np.cov(core.T, bias=True) + 1e-6 * np.eye(3)
                if np.linalg.det(spread) > last * 0.999:
                    break
                last = np.linalg.det(spread) if len(core) == size else np.inf
                off = x - core.mean(0)
                core = x[np.argsort((off @ np.linalg.inv(spread) * off).sum(1))[:size]]
            best = min(best, (last, core.mean(0).tolist()))
        own = np.array([[r[f"_c_{max(p, q)}_{min(p, q)}"] for p in "abc"] for q in "abc"]) + 1e-6 * np.eye(3)
        assert r._size == len(x) and np.linalg.det(own) <= 1.1 * best[0]
        assert np.abs(np.array([r._m_a, r._m_b, r._m_c]) - best[1]).max() < 0.5  # outliers are 8 away


def test_a_small_group_is_judged_with_its_language(spark):
    # Made-up texts: a source of two documents, one of them full of symbols.
    rows = [(i, made_up(i, 60 + i % 90, 5000), "en", "a") for i in range(100)] + [(200, made_up(7, 90, 5000), "en", "b"), (201, made_up(8, 90, 5000).replace("x", "$$#"), "en", "b")]
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("NOT kept").collect()} == {201}


def test_benchmark_items_are_found(spark, docs, texts, empty):
    items = [(1, " ".join(texts[8].split()[20_000:20_030])), (2, made_up(99, 30)), (3, None), (4, "")]
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(8, 1)]
    assert decontamination.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_adding_lines_shuffles_no_old_run(spark):
    runs = line_dedup.LineRuns(min_docs=3)
    for batch in range(6):
        runs.add(spark.range(1000).selectExpr(f"id * {batch + 1} AS key"))
    assert [len(level) for level in runs.levels] == [2, 1]
    held = Counter(i * (batch + 1) for batch in range(6) for i in range(1000))
    assert sorted(r.key for r in runs.frequent().collect()) == sorted(k for k, n in held.items() if n >= 3)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = runs.counted(spark.range(1000).withColumnRenamed("id", "key"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64m")
    assert plan.count("Bucketed: true") == 3 and plan.count("Exchange") == 1  # the batch's own


def test_rows_without_an_id_are_documents_of_their_own(spark):
    rows = [(None, f"{made_up(i, 5)}\nThe same line", "n") for i in range(12)] + [(3, None, "n"), (3, "\n\n", "n")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, n_lines string"), counts=("lines", "dropped")).collect()
    assert sorted((r.text, r.lines, r.dropped) for r in got) == sorted([(made_up(i, 5), 2, 1) for i in range(12)] + [("", 1, 0), ("\n\n", 3, 0)])


def test_benchmark_search_finds_what_a_plain_scan_finds(spark):
    """Made-up items, whole or cut or changed, in made-up documents: every one that a comparison of all pairs finds."""
    rng = random.Random(8)
    items = [(f"item {i}", made_up(500 + i, 8 + i, 200)) for i in range(40)]
    docs = []
    for i in range(150):
        words = rng.choice(items)[1].split()
        start = rng.choice([0, 0, 0, len(words) // 8])
        words = [w if rng.random() > 0.01 else "other" for w in words[start:]]
        docs.append((i if i % 7 else None, f"{made_up(i, rng.randrange(300), 200)} {' '.join(words).upper()} {made_up(900 + i, 40, 200)}", 1))
    table = spark.createDataFrame(docs, "doc_id long, text string, item int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    wanted, clean = set(), []
    for row in docs:
        there = decontamination.shingles(row[1].lower().split())
        held = {name for name, text in items if len(decontamination.shingles(text.lower().split()) & there) >= 0.8 * len(decontamination.shingles(text.lower().split()))}
        wanted |= {(row[0], name) for name in held}
        clean += [] if held else [row]
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table, benchmark).collect()}
    assert len(wanted) > 60 and found == wanted
    assert sorted(map(tuple, decontamination.drop_leaking(table, benchmark).collect()), key=str) == sorted(clean, key=str)


def test_languages(spark):
    # Made-up languages: each has its own syllables.
    def text(lang, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices({"aa": ["ka", "lo", "mi"], "bb": ["ße", "xu", "or"]}[lang], k=3)) for _ in range(40))

    rows = [(i, text(x, i), x) for i, x in enumerate(["aa", "bb"] * 40)]
    model = language_id.fit_on_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, text("aa", 900)), (2, text("bb", 901)), (3, None), (4, "12 - 7"), (5, "")]
    got = {r.doc_id: r for r in language_id.predict_language(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_url_rules_and_model(spark, empty):
    rules = {"net/": "block", "example.net/en/": "allow"}
    good = [f"https://site{i}.example.net/en/story-{i}" for i in range(60)]
    bad = [f"http://casino{i}.net/win/cash{i}" for i in range(60)]
    odd = [None, "no address", "HTTP://A.Example.NET/en/x?y#z", "https://example.net", "https://casino7.com/win/cash7", "https://site7.org/en/story-7"]
    pages = spark.createDataFrame(list(enumerate(odd + good + bad)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == got[1] == ("", "", None, "allow")
    assert got[2] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[3][:3] == ("example.net", "", None)
    assert got[4][2:] == (None, "block") and got[5][2:] == (None, "allow")


def test_page_text(spark):
    page = "<html><head><title>t</title></head><body><div class='top-menu'>Menu</div>{}<div id=comments><p>Nice!</p></div><footer>f</footer>"
    marked = page.format("<article><h1>Head</h1><p>A &amp; b<b>c</b><br>d<p>Last<aside>ad</aside></article>")
    # Without an article element, only the site's other pages tell that a box repeats.
    plain = [page.format(f"<div>Call us   today</div><div><p>{made_up(i, 20)}</p></div>") for i in range(8)]
    rows = [(i, "http://a.b/x", h) for i, h in enumerate([None, "", marked, *plain])]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (got[0], got[1], got[2]) == ("", "", "Head A & bc d Last")
    assert [got[3 + i] for i in range(8)] == [made_up(i, 20) for i in range(8)]


def test_page_text_beside_and_in_article_elements(spark):
    """Made-up pages of one site: the body is in main or a div and teasers are article elements, or a notice is in every article."""
    teasers = "<div class=related><article><h3>More</h3><p>Read on</p></article><article><h3>Else</h3></article></div>"
    layouts = ["<main><h1>Head</h1><p>{}</p></main>" + teasers, "<div><p>{}</p></div>" + teasers, "<article><p>{}</p><p>Call us today</p></article>"]
    rows = [(i, f"http://site{i % 3}.b/x", layouts[i % 3].format(made_up(i, 20))) for i in range(24)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(made_up(i, 20) in got[i] for i in range(24))
    assert not any(x in t for t in got.values() for x in ("Read on", "Else", "Call us"))


def test_page_text_of_ordinary_layouts(spark):
    """Made-up pages: names that only look like those of boxes, a site header, quotes without a pair, and deep nesting."""
    story = "<p>One two three.</p><p>Four five six.</p>"
    whole = "One two three. Four five six."
    cases = [
        (f'<div class="layout no-sidebar">{story}</div>', whole),
        (f'<div class="content ad-free">{story}</div>', whole),
        ('<article><p>One two three.</p><p class="share-price">Four five six.</p></article>', whole),
        (f"<header><h1>Site name</h1></header><div>{story}</div>", whole),
        ("<p title=it's>One two three.</p><p>Don't lose <b>me</b> now.", "One two three. Don't lose me now."),
        ("<div>a<i>b</i>" * 1000 + "end" + "</div>z" * 1000, " ".join(["ab"] * 999 + ["abend"] + ["z"] * 1000)),
        (f'<div class="site-nav">Home</div>{story}<div id="left_sidebar">Links</div><div class="adBanner">Buy</div><ul class="comment-list"><li>Nice</ul>', whole),
        ("<p>" + "long " * 300_000 + "</p>", ("long " * 300_000).strip()),
    ]
    cases += cases[:1]
    rows = [(i, f"http://host{i}.b/x", h, "x") for i, (h, _) in enumerate(cases)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    assert {i: got[i] for i, (_, t) in enumerate(cases) if got[i] != t} == {} and len(got) == len(cases)
    assert page_text.main_text(pages.limit(0)).count() == 0


def test_known_words_are_not_encoded_again(monkeypatch):
    """Words seen in an earlier batch serve with another case or mark; words beyond the most that are kept are encoded again."""
    monkeypatch.setattr(tokenizing, "KNOWN_WORDS", 2)
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = tokenizing.PieceEncoder(f.read())
    encoder.lookup({" cheese", "\nBread."})
    encoder.lookup({" butter"})
    pieces = [" Butter,", " Cheese,", " BREAD"]
    expected = {p: array("I", library_ids("word_bpe_49k.json", p)).tobytes() for p in pieces}
    assert {p: encoder.lookup({p})[p] for p in pieces} == expected
    # Without a model, only known words have values.
    encoder.tokenizer = SimpleNamespace(encode_batch_fast=lambda texts, add_special_tokens: [])
    assert encoder.lookup({" CHEESE."})[" CHEESE."] == encoder.known[" cheese"] + encoder.marks["."]


def test_a_page_gets_only_its_own_part_of_the_sites_tree(spark, monkeypatch):
    """Made-up pages of one site with a note for each of 12 topics: what reaches a page doesn't grow with the site."""
    given = []
    monkeypatch.setattr(page_text, "add_columns", lambda df, *args: given.append(df) or add_columns(df, *args))
    pages = [f"<div><section class=topic{i % 12}><div>Note {i % 12}</div><p>{made_up(i, 20)}</p></section></div>" for i in range(72)]
    rows = [(i, "http://a.b/x", h) for i, h in enumerate(pages)]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: made_up(i, 20) for i in range(72)}
    (known,) = (c for c in given[-1].schema["_page"].dataType.names if c != "text")
    assert 0 < given[-1].select(F.max(F.size(f"_page.{known}"))).first()[0] <= 5


def test_no_set_with_a_partner_is_set_aside(spark):
    """Pairs that are barely similar, with all tokens that they don't share before the common ones."""
    rows = []
    for pair, size in enumerate([*range(1, 60), 333, 1000, 5001]):
        base = 1_000_000 * pair
        for only in range(size // 5 + 1):  # the larger set's own tokens; the smaller one has none or as many as may differ
            other = max(0, (100 * (size - only) - 80 * size) // 80)
            common = list(range(base + 10_000, base + 10_000 + size - only))
            one, two = list(range(base, base + only)) + common, list(range(base + 5_000, base + 5_000 + other)) + common
            if 100 * len(common) < 80 * (only + other + len(common)) or only not in (0, 1, size // 10, size // 5):
                continue
            rows += [(len(rows) + i, len(s), s[: ngram_join.start_length(len(s))]) for i, s in enumerate((one, two))]
    rows.append((-1, 3, [-5, -4, -3]))
    sets = spark.createDataFrame(rows, "_set long, n_shingles long, _start array<long>")
    assert {r._set for r in ngram_join._promising(sets).collect()} == set(range(len(rows) - 1))


def test_near_duplicates_with_shared_and_missing_ids(spark):
    """Made-up texts: two unrelated ones share an id, one has none, and one is delivered twice."""
    a, b, c = made_up(1, 200), made_up(2, 200), made_up(3, 200)
    rows = [(9, a), (9, b), (1, a + " more"), (2, b + " more"), (3, c), (None, c + " more"), (3, c)]
    got = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id) for r in got.collect()) == [(0, 3), (1, 1), (2, 2), (3, 3), (3, 3), (9, 1), (9, 2)]


def test_languages_with_many_copies_or_long_texts_only(spark):
    # Made-up languages: each has its own syllables.
    def text(syllables, seed, words=40):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(words))

    aa, bb, cc = ["ka", "lo", "mi"], ["ße", "xu", "or"], ["du", "he", "ny"]
    rows = [(text(aa, 0), "aa")] * 20_000 + [(text(aa, i), "aa") for i in range(1, 20)]
    rows += [(text(bb, i), "bb") for i in range(20)] + [(text(cc, i, 4000), "cc") for i in range(5)]
    model = language_id.fit_on_sample(spark.createDataFrame(rows, "text string, lang string"), per_language=30)
    assert model.languages == ["aa", "bb", "cc"]
    new = spark.createDataFrame([(i, text(x, 900 + i)) for i, x in enumerate([aa, bb, cc])], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.predict_language(new, model).collect()} == {0: "aa", 1: "bb", 2: "cc"}


def test_benchmark_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    items = spark.createDataFrame([(i, made_up(i, 20 + 3 * i, 60)) for i in range(12)], "item_id long, text string")
    held = [(i, " ".join(made_up(i, 20 + 3 * i, 60).split()[: 14 + 2 * i])) for i in range(12)]
    docs = spark.createDataFrame(held, "doc_id long, text string")

    def found():
        leaks = decontamination.find_leaks(docs, items, threshold=0.3, min_overlap=0.3)
        return {(r.doc_id, r.item_id): (round(r.score, 9), r.overlap) for r in leaks.collect()}

    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_CHARS", 700)
    assert len(whole) >= 12 and found() == whole


def test_skipped_blocks_hold_nothing():
    """The hits of a block-wise search against scoring every item in every passage."""
    rng = random.Random(8)
    items = [(i, made_up(3000 + i, rng.randrange(4, 40), 20_000), None) for i in range(400)]
    words = [decontamination.item_words(q, a) for _, q, a in items]
    totals = decontamination.Totals(len(items), sum(map(len, words)) / len(items), max(map(len, words)), Counter(w for x in words for w in set(x)))
    index = decontamination.ItemIndex(items, 0.5, totals)
    texts = [made_up(9000 + i, 150, 20_000).split() for i in range(60)]
    for i, text in enumerate(texts):  # whole items and halves of items
        text[40:40] = words[i * 5][: None if i % 2 else len(words[i * 5]) // 2 + 2]
    seen = [0, 0]
    ask = index.open_blocks

    def counted(passage, term):
        found = ask(passage, term)
        seen[0] += len(found[0])
        seen[1] += int((index.first_block[term + 1] - index.first_block[term]).sum())
        return found

    index.open_blocks = counted
    got = {(doc, item) for doc, item, _, _ in index.search(texts)}
    wanted = set()
    for doc, text in enumerate(texts):
        for start in range(-index.span, len(text), index.span):
            held = set(text[max(0, start) : start + 2 * index.span])
            wanted |= {(doc, i) for i, w in enumerate(index.weights) if sum(v for x, v in w.items() if x in held) >= 0.5}
    assert got == wanted and len(got) >= 60
    assert 2 * seen[0] < seen[1]  # most blocks are skipped
