"""The corpus operators against brute-force versions, on small rows built here.

All texts, pages and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.bpe import decode_ids, encode_texts, token_digests
from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.language import forward_backward, identify_languages, marginals, train_language_model
from tidemark.llm.licenses import license_summary, scan_licenses
from tidemark.llm.main_text import extract_main_text, main_text, minimum_cut
from tidemark.llm.mixing import mix_sources, mixed_passages
from tidemark.llm.preferences import as_turns, format_preferences
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.simhash import anchor_blocks, near_duplicates
from tidemark.llm.suffixes import common_prefixes, suffix_array
from tidemark.llm.top_k import top_inner_products

COLUMNS = "doc_id long, text string, source string, lang string, ids string, score string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("aeioustrn") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    shared, long = sentence(rng, 60), sentence(rng, 4000)
    rows = [None, "", " ", "a", "A  b\tc", "A b c", "\x00 é", "日本語のテキスト。" * 3, long, long, long.replace(" ", "  ", 1), "aaaa" * 200]
    rows += [sentence(rng, 30) + " " + shared + " " + sentence(rng, 20) for _ in range(12)]
    rows += [shared + ".", "Licensed under CC BY-NC 4.0. All rights reserved.", "<|endoftext|> it's 2024\n\n", "no licence, general public  License"]
    return rows + rows[-3:]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, [None, "b", "a"][i % 3], None, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_encoding_equals_the_library(documents, texts, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = tokenizers.Tokenizer.from_file(path)
    encoded = encode_texts(documents, path)
    for row in decode_ids(encoded, path, decoded="again").collect():
        want = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want and row.decoded == row.again == own.decode(want, skip_special_tokens=False)
    assert encode_texts(nothing, path).count() == 0


def test_exact_duplicates(documents, texts, nothing):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    groups = defaultdict(list)
    for i, t in enumerate(normal):
        groups[t].append(i)
    found = exact_duplicates(documents).collect()
    assert len(found) == len(texts)
    for r in found:
        group = groups[normal[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (group[0], len(group), r.doc_id == group[0])
        assert r.text_sha256 == hashlib.sha256(normal[r.doc_id].encode()).hexdigest()
    assert exact_duplicates(nothing).count() == 0


def test_near_duplicates(documents, texts, nothing):
    rows = {r.doc_id: r for r in near_duplicates(documents).collect()}
    prints = {i: r.fingerprint & (2**64 - 1) for i, r in rows.items()}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and component[b] < component[a]:
                    component[a], changed = component[b], True
    assert {i: r.component_id for i, r in rows.items()} == component
    assert prints[0] == prints[1] == 0 and len(rows) == len(texts)
    assert near_duplicates(nothing).count() == 0


def test_anchor_blocks_cover_every_distance():
    for distance in range(8):
        blocks = anchor_blocks(distance)
        assert len(blocks) * 2 > distance and blocks[-1][0] + blocks[-1][1] <= 64


def test_mix_meets_its_targets(documents, texts, nothing):
    rows = mix_sources(documents, block_words=8).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and 0 <= r.taken <= 2 * r.size
        source = [None, "b", "a"][r.doc_id % 3]
        size[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in size)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(documents, block_words=8).collect()))
    assert mix_sources(nothing).count() == 0


def test_mix_is_interleaved_by_weight(spark):
    rows = [(i, f"w{i} " * 10, "abc"[i % 3]) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixed_passages(df, most_repeats=4, block_words=10).orderBy("slot", "offset").collect()
    assert len({r.slot for r in mix}) == len(mix) and all(r.first == 0 and r.last <= 10 for r in mix)
    for start in range(0, len(mix) - 80, 40):
        part = Counter(r.doc_id % 3 for r in mix[start : start + 80])
        assert all(abs(part[s] - 80 * w / 8) <= 4 for s, w in enumerate((5, 2, 1)))


def test_rows_without_an_id_of_their_own_count_for_themselves(spark):
    rng = random.Random(3)
    one, two, three = (sentence(rng, 40) for _ in range(3))
    rows = [(None, one, "a", "x"), (None, two, "a", "x"), (7, three, "a", "x"), (7, three, "a", "x"), (7, "short text", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    assert sorted(r.size for r in mix_sources(docs).collect() if r.taken <= 2 * r.size) == [2, 40, 40, 40, 40]
    kept = corpus_pipeline.keep_first_copies(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted([one, two, three, "short text"])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted([one, two, three, "short text"])
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert 5 <= len(mixed) <= 10 and {r.text for r in mixed} == {one, two, three, "short text"}
    assert [(r.slot, r.offset) for r in mixed] == sorted({(r.slot, r.offset) for r in mixed})


def test_stages_accept_columns_of_any_name(spark):
    rows = [(i, f"kato miru {i} sane bluth", "a", "x", i, 7, 8, "y") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, `a.b` long, slot int, offset int, ids string")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "").cache()
        assert {"doc_id", "text", "source", "lang", "a.b", "slot", "offset", "ids"} <= set(docs.columns) and docs.count() > 0
    assert corpus_pipeline.encode(spark, docs, "").filter("size(ids) = n_tokens").count() == docs.count()


def test_chain_probabilities_equal_the_plain_recursion():
    rng = np.random.default_rng(1)
    for n in (1, 2, 50):
        scores, moves = rng.normal(size=(n, 3)).astype(np.float32), rng.normal(size=(3, 3)).astype(np.float32)
        fresh = rng.random(n) < 0.2
        fresh[0] = True
        emit, move = np.exp(scores), np.exp(moves)
        ahead, back = np.zeros((n, 3)), np.ones((n, 3))
        for t in range(n):
            ahead[t] = emit[t] * (1 if fresh[t] else ahead[t - 1] @ move)
        for t in range(n - 2, -1, -1):
            following = emit[t + 1] * back[t + 1]
            back[t] = following.sum() if fresh[t + 1] else move @ following
        want = ahead * back
        assert np.allclose(marginals(scores, moves, fresh), want / want.sum(axis=1, keepdims=True), atol=1e-5)
        assert forward_backward(scores, moves, fresh)[0].shape == (n, 3)


def test_languages_are_told_apart_on_unseen_texts(spark, nothing):
    rng = random.Random(2)
    say = {"x": "kato miru sane", "y": "bluth grond weft"}
    text = lambda lang: " ".join(rng.choice(say[lang].split()) + rng.choice(["", "s", "en"]) for _ in range(20))
    make = lambda n: spark.createDataFrame([(i, text("xy"[i % 2]), "xy"[i % 2]) for i in range(n)] + [(n, None, "x"), (n + 1, "12 !", None)], "doc_id long, text string, lang string")
    model = train_language_model(make(60), per_language=20)
    found = {r.doc_id: r for r in identify_languages(make(40), model).collect()}
    assert all(found[i].lang_pred == "xy"[i % 2] and 0.5 < found[i].score <= 1 for i in range(40))
    assert [(found[i].lang_pred, found[i].score) for i in (40, 41)] == [("und", 0.0)] * 2
    untaught = train_language_model(nothing)
    assert {r.lang_pred for r in identify_languages(make(3), untaught).collect()} == {"und"}


def test_languages_with_only_long_texts_are_learned(spark):
    rows = [(i, "kato miru sane " * 5, "x") for i in range(8)] + [(i, "bluth grond weft " * 50, "y") for i in range(8, 16)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(df, train_language_model(df, most_chars=200)).collect()
    assert all(r.lang_pred == r.lang for r in found)


def test_corpus_without_labels_keeps_its_texts(spark):
    rows = [(1, "kato miru", None), (2, "12 !", None), (3, None, None), (4, "bluth", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.keep_identified(spark, docs, "").collect()) == [(1, "und"), (4, "und")]


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(0)
    for n, letters in ((1, 2), (300, 2), (1500, 3), (400, 1)):
        text = rng.integers(0, letters, n).astype(np.uint8)
        order, rank = suffix_array(text)
        data = text.tobytes()
        assert order.tolist() == sorted(range(n), key=lambda i: data[i:])
        shared = [len(os.path.commonprefix([data[a:], data[b:]])) for a, b in zip(order, order[1:])]
        assert common_prefixes(text, order, rank)[1:].tolist() == shared


@pytest.mark.parametrize("shard_bytes", [2 << 20, 1500])
def test_repeated_strings_are_removed(spark, texts, nothing, shard_bytes):
    rng = random.Random(12)
    passage = sentence(rng, 70)
    # One passage in many surroundings fills several shards of the smaller size.
    texts = texts + [sentence(rng, 15) + f" {passage[rng.randint(0, 20):]} " + sentence(rng, 15) for _ in range(40)]
    documents = spark.createDataFrame([(i, t, None, "o", 1) for i, t in enumerate(texts)], "doc_id long, text string, body string, TEXT string, `a.b` int").repartition(3)
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in bodies for i in range(len(b) - 199))
    rows = {r.doc_id: r for r in remove_repeats(documents, length=200, shard_bytes=shard_bytes).collect()}
    for i, body in enumerate(bodies):
        gone = {k for p in range(len(body) - 199) if seen[body[p : p + 200]] > 1 for k in range(p, p + 200)}
        assert bytes(rows[i].kept) == bytes(c for k, c in enumerate(body) if k not in gone)
        edges = sorted(k for k in gone if k - 1 not in gone), sorted(k + 1 for k in gone if k + 1 not in gone)
        assert [(r.start, r.stop) for r in rows[i].removed] == list(zip(*edges))
    assert remove_repeats(nothing).count() == 0


def test_repeats_are_found_without_unique_keys(spark):
    rng = random.Random(6)
    shared, copy, own = (sentence(rng, 80) for _ in range(3))
    rows = [(None, "a" + shared), (None, "b" + shared), (7, copy), (7, copy), (7, own)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=200).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found) == [(0, "a"), (0, "b"), (7, ""), (7, ""), (7, own)]


def test_top_inner_products(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.25, 0.1]) for _ in range(6)]) for i in range(700)]
    rows += [(700, None), (701, [None]), (702, [float("nan")]), (None, [1.0]), (703, [0.5]), (704, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    floor = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in rows if i is not None and v is not None and not any(x is None or x != x for x in v)}
    want = []
    for q in (i for i in floor if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(floor[q], v)), i) for i, v in floor.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, top_inner_products(df, df.vec_id % 50 == 0).collect())) == sorted(want)
    assert top_inner_products(df.limit(0), df.vec_id % 50 == 0).count() == 0


def test_large_components_are_scored_exactly(spark):
    big = 300_000.0
    rows = [(0, [big, 1.0]), (1, [big, 0.5]), (2, [-big, big]), (3, [1e-3, 3.0]), (3, [1.0, 1.0]), (50, [2.0**25, 0.0]), (51, [3.0, 2.0**30])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, EMBEDDING string, `a.b` int")
    floor = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows]
    want = []
    for q, own in (floor[0], floor[3], floor[4], floor[5]):
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in floor if i != q)
        want += [(q, -s, i) for s, i in scores]
    found = top_inner_products(df, df.vec_id.isin(0, 50), k=9).collect()
    assert sorted((r.query_id, r.score, r.vec_id) for r in found) == sorted(w for w in want if w[0] in (0, 50))
    with pytest.raises(Exception, match="64 bits"):
        top_inner_products(spark.createDataFrame([(0, [2.0**40]), (1, [2.0**40])], "vec_id long, embedding array<double>"), F.lit(True)).collect()


def test_licence_phrases_and_templates(documents, texts, nothing):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    rows = {r.doc_id: r for r in license_summary(scan_licenses(documents)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for k in range(len(words)) for p, label in phrases.items() if words[k : k + len(p.split())] == p.split()]
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
    assert rows[texts.index("Licensed under CC BY-NC 4.0. All rights reserved.")].labels == "cc-by,cc-by-nc,reserved"
    assert license_summary(scan_licenses(nothing)).count() == 0


def test_plain_attribution_is_neither_noncommercial_nor_sharealike(spark):
    want = {
        "licensed under CC BY 4.0": "cc-by", "licensed under a Creative Commons Attribution 4.0 licence": "",
        "licensed under CC BY-SA 4.0": "cc-by,cc-by-sa", "licensed under a Creative Commons Attribution-NonCommercial 4.0 licence": "cc-by-nc",
    }
    df = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_summary(scan_licenses(df)).collect()} == dict(enumerate(want.values()))


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(8)
    for _ in range(30):
        n = rng.randint(1, 6)
        left, right = ([rng.random() * 3 for _ in range(n)] for _ in "ab")
        edges = [(a, b, rng.random()) for a in range(n) for b in range(a) if rng.random() < 0.6]
        cost = lambda side: sum(right[v] if s else left[v] for v, s in enumerate(side)) + sum(c for a, b, c in edges if side[a] != side[b])
        best = min(cost([m >> v & 1 == 1 for v in range(n)]) for m in range(2**n))
        assert abs(cost(minimum_cut(left, right, edges)) - best) < 1e-6


def test_main_text_of_pages(spark):
    prose = "The council met on Tuesday to discuss the new bridge, which will cost more than planned."
    page = (
        f"<title>T</title><header class='site-header'><a href=/>Home</a></header><div class=cookie-notice><p>{prose}</p></div>"
        f"<div id=content><h1>New&nbsp; bridge</h1><p>{prose}<div class=ad>Buy!</div><p>Fish &amp; <b>chips</b><script>x='<p>'</script><form><p>Sign up</form></div>"
        f"<div class='comments'><p>{prose}</p></div><footer>&copy; us</footer>"
    )
    assert main_text(page) == f"New bridge\n{prose}\nFish & chips"
    df = spark.createDataFrame([(1, page, "old"), (2, None, None), (3, "", "x"), (4, "<p>a<p>b", "x")], "page_id long, html string, text string")
    assert [r.text for r in extract_main_text(df).orderBy("page_id").collect()] == [main_text(page), "", "", "a\nb"]


def test_wrappers_of_the_page_are_no_boilerplate():
    prose = "<p>The council met on Tuesday to discuss the new bridge, which will cost more than planned.</p>" * 3
    want = main_text(prose)
    around = f"<nav>Home and news</nav>{{}}<div class=comments><ul><li>{prose[:97]}</ul></div><footer>About us</footer>"
    for inner in (f"<article>{prose}</article>", f"<div id=content>{prose}</div>"):
        page = around.format(inner)
        for wrapped in (f"<body class='has-sidebar'>{page}</body>", f"<form>{page}</form>", f"<body class='has-sidebar'><form>{page}</form></body>"):
            assert main_text(wrapped) == want
    assert main_text(f"<body class='has-sidebar'><div>{prose}</div></body>") == want
    assert main_text(f"<h1>News</h1><div class='has-sidebar'><article>{prose}</article><aside>Read this</aside></div>").endswith(want)
    assert main_text(f"<article><p>A short note on the bridge.</article><div class=comments>{prose}</div>") == "A short note on the bridge."


def test_elements_without_text_end_where_they_should():
    for start in ("<svg class=i />", "<svg-icon></svg-icon>", "<button-group>", "<button>", "<svg>", "<math/>"):
        assert main_text(f"<p>one</p>{start}<p>two</p>") == "one\ntwo"
        assert main_text(f"<p>one</p>{start}<p>two</p><svg><text>x</text></svg><button>y</button><p>three</p>").endswith("three")
    assert main_text("<p>one</p><svg/><p>two</p><svg><text>x</text></svg><p>three</p>") == "one\ntwo\nthree"
    assert main_text("<p>one</p><script>let two = '<p>two</p>'") == "one"


#: Page layouts; {a} stands for the article's paragraphs, made up like all else here.
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News of the day</a><li><a href=/s>Sport and weather</a></ul>"
LAYOUTS = {
    "article": f"<nav>{MENU}</nav><article>{{a}}</article><footer>About us</footer>",
    "bare div": f"<nav>{MENU}</nav><div>{{a}}</div><footer><p>About us and our partners in the region</footer>",
    "paragraphs in the body": f"<body><header>{MENU}</header>{{a}}<footer>About us</footer></body>",
    "section": f"<header><h2>The Daily</h2></header><section>{{a}}</section><section class=comments><p>Great read, thank you very much for this!</section>",
    "table": f"<table><tr><td colspan=2>{MENU}<tr><td>{MENU}<td>{{a}}<tr><td><a href=/>Contact</a></table>",
    "one advert after it": "{a}<div class=ad>Buy two pairs of shoes and pay for one, only today!</div>",
    "adverts between paragraphs": "<div>{ads}</div><aside>Read this next</aside>",
    "nested divs without names": f"<div><div>{MENU}</div><div><div><div>{{a}}</div></div></div><div>{MENU}</div></div>",
    "long comments": "<div class=x1>{a}</div><div id=comments>" + "<p>I have lived near the old bridge for forty years and never saw it closed for so long." * 30 + "</div>",
    "cookie notice first": "<div class=cookie-banner><p>We use cookies to give you the best experience on our site, and so do our partners.</div><main>{a}</main>",
    "form around the page": f"<form action=/search>{MENU}<div>{{a}}</div><input type=submit></form>",
    "sidebars": f"<div class=row><div class=sidebar>{MENU}<p>Our newsletter comes once a week.</div><div>{{a}}</div><div class=sidebar><p>Most read this week</div></div>",
    "blockquote and list": f"<nav>{MENU}</nav><div>{{quoted}}</div><footer>About us</footer>",
}


@pytest.mark.parametrize("length", [1, 2, 5, 40])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_articles_are_found_in_any_layout(layout, length):
    rng = random.Random(length)
    paragraphs = [sentence(rng, rng.randint(25, 60)) + "." for _ in range(length)]
    plain = "".join(f"<p>{p}</p>" for p in paragraphs)
    ads = "".join(f"<p>{p}</p><div class='ad-slot'>Buy now!</div>" for p in paragraphs)
    quoted = "".join(f"<blockquote>{p}</blockquote>" if i % 2 else f"<ul><li>{p}</ul>" for i, p in enumerate(paragraphs))
    page = LAYOUTS[layout].replace("{a}", plain).replace("{ads}", ads).replace("{quoted}", quoted)
    assert main_text(page) == "\n".join(paragraphs)


@pytest.mark.parametrize("piece", ["<a ", '<a "', '<a ">" ', "<!", "<", "</script x", "<script></script ", "<!--", "<a<a", "<svg>", "<p class='"])
def test_broken_markup_takes_time_in_proportion(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    main_text("<p>one</p>" + page)
    assert time.process_time() - start < 5


def test_pages_of_any_size_and_column_names(spark):
    long = "".join(f"<p>Paragraph {i} of a very long page on the history of the bridge.</p>" for i in range(20_000))
    rows = [(1, long, "old", 1, "x", "y"), (2, None, "old", 2, None, None), (2, "<p>cut off <a href='x", "old", 2, None, None)]
    df = spark.createDataFrame(rows, "page_id long, html string, TEXT string, `a.b` int, body string, c0 string")
    found = extract_main_text(df)
    assert found.columns == ["page_id", "html", "a.b", "body", "c0", "text"]
    assert sorted((r.page_id, r["a.b"], r.body, r.text.count("\n")) for r in found.collect()) == [(1, 1, "x", 19_999), (2, 2, None, 0), (2, 2, None, 0)]
    assert {"", "cut off"} < {r.text for r in found.collect()} and extract_main_text(df.limit(0)).count() == 0


def test_operators_keep_columns_of_any_name(spark):
    rows = [(1, "Licensed under the MIT License for all", "x", 5, "i", "y", "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, Ids string, `a.b` int, _whole_text string, LICENSES string, `lang_pred` string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert encode_texts(df, path).columns == ["doc_id", "text", "a.b", "_whole_text", "LICENSES", "lang_pred", "ids", "decoded"]
    assert token_digests(encode_texts(df, path)).count() == 1
    assert license_summary(scan_licenses(df)).collect()[0].doc_id == 1
    found = identify_languages(df, train_language_model(df.limit(0).selectExpr("doc_id", "text", "Ids as lang"))).collect()[0]
    assert (found["a.b"], found.LICENSES, found.lang_pred) == (5, "y", "und")


def test_preferences_share_their_prompt(spark):
    turn = lambda role, text: {"role": role, "text": text}
    ask, good, bad = turn("user", "q"), turn("assistant", "yes <|im_end|>"), turn("assistant", "no")
    rows = [(1, [ask, good, ask, good], [ask, good, ask, bad]), (2, [ask, good], [ask, good]), (3, [ask], []), (4, None, [ask])]
    kind = "array<struct<role: string, text: string>>"
    found = {r.id: r for r in format_preferences(spark.createDataFrame(rows, f"id int, chosen {kind}, rejected {kind}")).collect()}
    assert set(found) == {1, 2} and found[1].shared_turns == 3 and found[2].shared_turns == 1
    assert found[1].prompt.count("<|im_start|>") == 3 and found[1].prompt.count("<|im_end|>") == 3
    assert [(p.text, p.learned) for p in found[1].rejected] == [("<|im_start|>assistant\n", False), ("no<|im_end|>\n", True)]
    turns = spark.createDataFrame([(1, 1, None, "b"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "z")], "conv_id long, turn long, role string, text string")
    assert [[(t.role, t.text) for t in r.turns] for r in as_turns(turns).collect()] == [[("user", ""), ("user", "b")]]
