import random
import textwrap

import numpy as np
from pyspark.sql import functions as F

from playlake.llm import decontaminate, html_text, language, licenses, nearest


def test_passages_against_all_windows(spark):
    rnd = random.Random(2)
    word = lambda: rnd.choice(["A", "b", "c", "é", "9"])
    docs = [(i, rnd.choice([" ", ", "]).join(word() for _ in range(rnd.randint(0, 60)))) for i in range(120)]
    docs += [(900, None), (901, "!!"), (902, "a b")]
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([0, 1, 2, 4, 7, 9, 12, 12])]
    items = [i for i in items if i[0] != 1] + [(50, None)]
    docs_frame = spark.createDataFrame(docs, "doc_id long, text string")
    items_frame = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontaminate.find_passages(
        docs_frame, items_frame, window=4, block_bytes=300, part_bytes=20).collect()}
    split = lambda t: [w for w in (t or "").lower().replace(",", " ").replace("!", " ").split()]
    for doc_id, text in docs:
        words, hit, met, longest = split(text), set(), set(), 0
        for item_id, item in items:
            item = split(item)
            n = min(4, len(item))
            for a in range(len(item) - n + 1 if n else 0):
                for b in range(len(words) - n + 1):
                    if words[b:b + n] == item[a:a + n]:
                        hit |= set(range(b, b + n))
                        met.add(str(item_id))
                        m = n
                        while a + m < len(item) and b + m < len(words) and item[a + m] == words[b + m]:
                            m += 1
                        longest = max(longest, m)
        r = got[doc_id]
        assert (r.n_words, r.n_hit, r.items, r.match_words) == (len(words), len(hit), sorted(met), longest)
    clean = decontaminate.remove_contaminated(docs_frame, items_frame, window=4)
    assert {r.doc_id for r in clean.collect()} == {i for i, r in got.items() if not r.n_hit}
    assert decontaminate.remove_contaminated(docs_frame, items_frame.limit(0)).count() == len(docs)


def test_license_statements(spark):
    docs = [(1, "Text.\nReleased under the MIT License.\nMore."), (2, "the license of my car"), (3, None), (4, ""),
            (5, "This work is licensed under the GNU General Public License, version 2.\nx\nLicensed under CC BY-SA 4.0."),
            (6, "This work is licensed under the GNU General Public License, version 1.")]
    got = licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.license) for r in got) == [(1, 6, "MIT"), (5, 0, "GPL-2.0"), (5, 73, "CC-BY-SA-4.0")]
    assert all(r.reduction > 0.3 and not r.n_different for r in got)


def test_wrapped_license_notices():
    matcher = licenses.LicenseMatcher(licenses.TEMPLATES, 0.1)
    for name, prefix in (("MIT", ""), ("BSD-3-Clause", " * ")):
        notice = textwrap.fill(licenses.TEMPLATES[name][1], 80, initial_indent=prefix, subsequent_indent=prefix)
        text = f"About the license.\n\nCopyright someone\n{notice}:\nmore\n\nEnd"
        found = [s for _, block in licenses.candidate_blocks(text) for s in matcher.match(block)]
        assert [(s["license"], s["n_different"]) for s in found] == [(name, 0)]


def test_several_licenses_in_one_block():
    matcher = licenses.LicenseMatcher(licenses.TEMPLATES, 0.1)
    notices = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    for gap in (" ", "\n", " and some other words "):
        block = gap.join(text for _, text in notices)
        found = matcher.match(block)
        assert [s["license"] for s in found] == [name for name, _ in notices]
        assert all(block[s["start"]:].startswith(s["block"]) for s in found)


PAGE = """<html><head><title>t</title><style>p{}</style></head><body><div class="cookie-notice">We use cookies</div>
<nav><a href=/>Home</a></nav><article><h1>Head &amp; tail</h1><p>First&nbsp;  line<br>goes on<p>Second
<div class=ad>Buy</div><script>x("<p>no</p>")</script><!-- <p>no</p> --><ul><li><a href=a>Other page</a></ul>
<section id="comments"><p>Nice!</p></section></article><footer>f</footer>"""


def test_article_text():
    assert html_text.main_text(PAGE) == "Head & tail\n\nFirst line goes on\n\nSecond"
    assert html_text.main_text("") == "" and html_text.main_text("plain") == "plain"


def test_blocks_without_an_article_element():
    text = "It was the best of times and it was the worst of times, as all of them said to the man in the house."
    junk = "Jobs Press Terms Privacy Imprint Contact Sitemap Careers Partners Investors Developers Blog Status Pricing"
    page = f"<div>{junk}</div><div>Menu</div><p>{text}</p><p>Short one.</p><p>{text}</p><div><a>{text}</a></div><div>End</div>"
    assert html_text.main_text(page) == f"{text}\n\nShort one.\n\n{text}"


def test_wrappers_named_like_menus_or_comments():
    text = "It was the best of times and it was the worst of times, as all of them said to the man in the house."
    aside = f'<div class="comments"><p>{text}</p><p>{text}</p></div>'
    for name in ('class="has-sidebar"', 'id="page-with-header"', 'class="comments-open"', 'class="share"'):
        assert html_text.main_text(f"<p>Top</p><div {name}><article><p>{text}</p></article></div>") == text
        assert html_text.main_text(f"<main><div {name}><p>{text}</p></div></main>") == text
    assert html_text.main_text(f'<div class="has-sidebar"><article><p>{text}</p></article>{aside}</div>') == text
    assert html_text.main_text(f'<div class="has-sidebar"><p>{text}</p>{aside}</div>') == text
    assert html_text.main_text(f"<p>{text}</p>{aside}") == text


def test_broken_and_linked_markup_keeps_the_article():
    text = "The story of the town is one of the oldest and it is told by many to this day. " * 2
    text = text.strip()
    assert html_text.main_text(f"<html><head><title>x</title><body><p>{text}</p></body></html>") == text
    assert html_text.main_text(f"<head><meta charset=utf-8><p>{text}</p>") == text
    assert html_text.main_text(f"<nav><a href=/>Home</a><main><p>{text}</p></main>") == text
    linked = f"<article><h2><a href=/a>Linked heading</a></h2><p>{text}</p><ul><li><a href=/b>Entry</a></li></ul><p>{text}</p><p>End.</p></article>"
    assert html_text.main_text(linked) == f"Linked heading\n\n{text}\n\nEntry\n\n{text}\n\nEnd."
    assert html_text.main_text(f"<h1>Title</h1><p>{text}</p><p>The end.</p>") == f"Title\n\n{text}\n\nThe end."


def test_undecided_blocks_against_a_plain_search():
    rnd = random.Random(3)
    for _ in range(400):
        article = rnd.random() < 0.6
        labels = [rnd.choice([True, False, None, None]) for _ in range(rnd.randint(1, 9))]
        blocks = [html_text.Block("x", 1, int(article and label is None and rnd.random() < 0.3), article) for label in labels]
        want = []
        for i, block in enumerate(blocks):
            edge = not block.link_letters if article else None
            before = next((x for x in labels[i::-1] if x is not None), edge)
            after = next((x for x in labels[i:] if x is not None), edge)
            if before is None or after is None:
                want.append(after if before is None else before)
            else:
                want.append(before if before == after else article and not block.link_letters)
        if set(labels) == {None}:
            want = [not block.link_letters for block in blocks]
        assert html_text.second_pass(blocks, labels) == want


def test_languages_without_stop_words():
    # Made-up sentences.
    russian = "Вчера вечером мы долго гуляли по набережной, а потом пили горячий чай и говорили о новых книгах."
    chinese = "昨天晚上我们在河边散步了很久，然后喝了热茶，谈论了新书和下个月的旅行计划。"
    italian = "Ieri sera abbiamo camminato a lungo sul fiume, poi abbiamo bevuto tè caldo e parlato di libri nuovi."
    for text in (russian, chinese, italian):
        menu = f"<div><a href=/>{text}</a></div>"
        assert html_text.main_text(f"{menu}<h1>{text[:9]}</h1><p>{text}</p><p>{text}</p>{menu}").endswith(f"{text}\n\n{text}")
        assert html_text.main_text(f"<h1>{text[:9]}</h1><p>{text}</p>") == f"{text[:9].strip()}\n\n{text}"


def test_page_column(spark):
    pages = spark.createDataFrame([(PAGE,), (None,), ("<p>a",)], "html string")
    assert [r[0] for r in pages.select(html_text.extract_text("html")).collect()][1:] == ["", "a"]


# Made-up sentences from frequent words of each language.
WORDS = {"en": "the of and with this that was which from have their would there about",
         "de": "der die und nicht eine werden auch nach durch zwischen haben wurde sich über",
         "fr": "les des dans pour avec cette leur mais nous être entre aussi depuis très"}


def language_rows(seed, count, words):
    rnd = random.Random(seed)
    return [(i, " ".join(rnd.choice(WORDS[x].split()) for _ in range(words)), x, f"{x}.example.org")
            for i, x in enumerate(rnd.choice(list(WORDS)) for _ in range(count))]


def test_language_of_unseen_texts(spark):
    schema = "doc_id long, text string, lang string, host string"
    model = language.fit_text_model(spark.createDataFrame(language_rows(1, 200, 60), schema))
    rows = language_rows(2, 300, 12) + [(900, None, "en", None), (901, "123 456", None, None), (902, "xq zvkj wqpx zzkq jjxw qqvz kkzx", None, "a.b")]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, schema), model).collect()}
    assert len(got) == 303
    assert sum(got[i].language == x for i, _, x, _ in rows[:300]) >= 295
    assert {got[i].language for i in (900, 901, 902)} == {language.UNKNOWN}


def test_language_evidence_beside_the_text(spark):
    model = language.fit_text_model(spark.createDataFrame(language_rows(1, 200, 60), "doc_id long, text string, lang string, host string"))
    rows = [(i, "und nicht eine über", None, "http://www.haus.de/a") for i in range(40)]
    rows += [(50, "no", None, "http://haus.de/b"), (51, "no", "fr-CA", None), (52, "no", "en", "not a url")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, declared string, url string")
    got = {r.doc_id: r.language for r in language.identify(frame, model, declared="declared", address="url").collect()}
    assert (got[0], got[50], got[51], got[52]) == ("de", "de", "fr", "en")
    assert language.identify(frame.limit(0), model, declared="declared").count() == 0


def test_stray_labels_lose_no_document(spark):
    # Made-up labels, each on one text of a language that others name rightly.
    schema = "doc_id long, text string, lang string, source string"
    rows = language_rows(5, 120, 30)
    stray = [(1000 + i, text, f"stray{'abcdefgh'[i]}", None) for i, (_, text, _, _) in enumerate(rows[:8])]
    docs = spark.createDataFrame(rows + stray, schema).withColumn("language", F.lit("mine"))
    model = language.fit_text_model(docs, most_languages=3)
    assert len(model.languages) == 4 and not any(x.startswith("stray") for x in model.languages)
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns and {r.language for r in kept.collect()} == {"mine"} and kept.count() == 128


def test_rare_and_unlabelled_languages_are_kept(spark):
    # Made-up sentences; the rare language has 3 texts among 9,000.
    rare = [(10_000 + i, "ja nei ikke hvorfor deres gjennom " * 4 + str(i), "no-NO", "n") for i in range(3)]
    schema = "doc_id long, text string, lang string, source string"
    docs = spark.createDataFrame(language_rows(3, 9000, 20) + rare, schema)
    model = language.fit_text_model(docs)
    assert model.languages == ["de", "en", "fr", "no", language.UNKNOWN]
    assert language.keep_identified(docs).filter("doc_id >= 10000").count() == 3
    other = spark.createDataFrame([(1, "zwykly przyklad zdania wymyslonego tylko tutaj", "pl", None)], schema)
    assert language.identify(other, model, declared="lang").first().language == "pl"
    unlabelled = docs.limit(50).withColumn("lang", F.lit(None).cast("string"))
    assert language.keep_identified(unlabelled).count() == 50


def test_neighbours_against_all_rows(spark):
    rnd = np.random.default_rng(0)
    centres = rnd.normal(size=(20, 16)) * 2
    vectors = centres[rnd.integers(20, size=3000)] + rnd.normal(size=(3000, 16))
    vectors[::3] = vectors[0]  # a third of all rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3001, None), (3002, [0.0] * 16), (3003, [float("nan")] * 16), (3004, [None] * 16), (3005, [float("inf")] * 16), (3006, [1.0])]
    frame = nearest.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    assert frame.count() == 3000
    got = nearest.search(frame, frame.filter(F.col("id") % 50 == 0), k=10, sample_rows=1000, block_rows=200).collect()
    found = hits = 0
    for q in range(0, 3000, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert all(r.distance == distance[r.id] for r in mine)
        assert [(r.distance, r.id) for r in mine] == sorted((r.distance, r.id) for r in mine)
        found += 10
        hits += len(set(want) & {r.id for r in mine})
    assert hits >= 0.9 * found


def test_few_candidates(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])], "id long, v array<double>")
    got = nearest.search(frame, frame.filter("id = 1")).collect()
    assert [(r.rank, r.id) for r in sorted(got, key=lambda r: r.rank)] == [(1, 3), (2, 2)]
    assert nearest.search(frame.limit(0), frame.limit(0)).count() == 0
