"""Learned operators: held-out accuracy on invented texts, and odd rows."""

from __future__ import annotations

import itertools
import time

import numpy as np

from tests.llm.texts import documents, odd_rows, prose
from tidemark.llm.languages import WordEvidence, fit_languages, identify_languages, keep_identified, label_texts, marginals
from tidemark.llm.page_examples import example_pages
from tidemark.llm.page_text import extract_main_text, main_text, parse_page, standard_model
from tidemark.llm.quality import Scorer, fit_quality, keep_good, score_quality

STEMS = {"xa": "ra me lo tin sak ve dor un pel ish", "xb": "schu ber gen ung zei kor lich pfa ein tes"}


def test_languages_of_whole_and_mixed_texts(spark):
    model = fit_languages([(prose(i, 80, stems), name) for i in range(150) for name, stems in STEMS.items()])
    a, b = prose(900, 30, STEMS["xa"]), prose(901, 50, STEMS["xb"])
    (_, _, one), (mixed, score, words) = label_texts([a, f"{a} {b}"], model, WordEvidence(model))
    assert set(one) == {0}
    assert mixed == "xb" and 0.5 < score < 0.75
    assert words.tolist() == [0] * 30 + [1] * 50
    rows = odd_rows()
    found = [r for r in identify_languages(documents(spark, rows), model).collect()]
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {20, 21, 22}
    assert keep_identified(documents(spark, rows), model, 0.5).count() == len(rows) - 4  # those without letters, and one in no known language
    assert identify_languages(documents(spark, rows), fit_languages([])).where("lang_pred != 'und'").count() == 0


def test_word_probabilities_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(2)
    evidence, transitions, lengths = rng.random((9, 3)) + 0.01, rng.normal(size=(3, 3)), np.array([4, 0, 5])
    expected = np.zeros_like(evidence)
    for start, length in ((0, 4), (4, 5)):
        for path in itertools.product(range(3), repeat=length):
            weight = np.prod([evidence[start + i, k] for i, k in enumerate(path)])
            weight *= np.exp(sum(transitions[a, b] for a, b in zip(path, path[1:])))
            for i, k in enumerate(path):
                expected[start + i, k] += weight
    assert np.allclose(marginals(evidence, lengths, transitions)[0], expected / expected.sum(axis=1, keepdims=True))


def test_unknown_languages_and_random_letters_go(spark):
    model = fit_languages([(prose(i, 80, stems), name) for i in range(150) for name, stems in STEMS.items()])
    texts = ["すべての人間は 生まれながらにして自由であり", "Все люди рождаются свободными и равными", "½ ½ ¾",
             prose(3, 40, "q w x z j k v y g h"), f"{prose(4, 30, STEMS['xa'])} {prose(5, 30, STEMS['xb'])}", prose(6, 5, STEMS["xb"])]
    table = documents(spark, [(i, text, "s") for i, text in enumerate(texts)])
    assert {r.doc_id for r in keep_identified(table, model, 0.5).collect()} == {4, 5}
    assert identify_languages(table, model).where("doc_id = 2").first().lang_pred == "und"


def test_clean_texts_in_three_languages_stay(spark):
    stems = STEMS | {"xc": "qua zzi oli gno ette chia fru bbo"}
    model = fit_languages([(prose(i, 80, s), name) for i in range(150) for name, s in stems.items()])
    text = " ".join(prose(950 + i, 40, s) for i, s in enumerate(stems.values()))
    assert keep_identified(documents(spark, [(1, text, "s0"), (2, "12 34", "s0")]), model, 0.5).count() == 1


def test_quality_on_held_out_texts(spark):
    def sample(seeds):
        return [(prose(i, 150), 1) for i in seeds] + [(" | ".join(prose(i, 150).upper().split()), 0) for i in seeds]

    model = fit_quality(sample(range(200)))
    held = sample(range(500, 560))
    right = [(score >= 0.5) == label for (_, label), score in zip(held, Scorer(model).scores([t.encode() for t, _ in held]))]
    assert sum(right) >= 0.95 * len(right)
    rows = odd_rows()
    assert all(0 <= r.score <= 1 for r in score_quality(documents(spark, rows), model).collect())
    assert keep_good(documents(spark, rows), model, 0.0).count() == len(rows)
    assert Scorer(fit_quality([])).scores([b"x"]).tolist() == [0.5]


def test_main_text_on_held_out_pages():
    right = total = 0
    for page in example_pages(150, seed=77):
        elements, blocks = parse_page(page)
        label = [False] * len(elements)
        for i, element in enumerate(elements[1:], 1):
            label[i] = element.label == "main" if element.label else label[element.parent]
        belief, _ = standard_model().beliefs(elements)
        right += sum(label[i] == (belief[i] > 0.5) for i, _ in blocks)
        total += len(blocks)
    assert right >= 0.97 * total


def test_main_text_of_broken_and_odd_pages(spark):
    page = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1>"
            "<p><b>one  <i>two</i><br>three<p>four &lt;5&gt; <!-- no --></article><footer>end</footer>")
    assert main_text(page, standard_model()) == "A & B\n\none two three\n\nfour <5>"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (None, "u", "<p"), (4, "u", "<article>" + "<p>word" * 20_000)]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2].text == found[3].text == "" and found[2].n_chars == 0
    assert found[4].n_chars == 20_000 * 6 - 2


def test_text_after_elements_that_are_left_open():
    model = standard_model()
    article = "<article><h1>A</h1><p>one two three</p></article>"
    for start in ("<head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title>", "<head><link rel=icon></head><body>"):
        assert main_text(f"<html>{start}{article}", model) == "A\n\none two three"
    for drawing in ('<svg class="i" />', "<svg><title/><path d='M0'/></svg>", "<svg><path d='M0'>"):
        assert main_text(f"<body><article>{drawing}<h1>A</h1><p>one two three</p></article>", model) == "A\n\none two three"
    formula = "<math><semantics><mrow><mi>x</mi><mspace/><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert main_text(f"<body><article><h1>A</h1><p>so {formula} holds</p></article>", model) == "A\n\nso x=2 holds"


def test_quotes_and_pages_without_an_article_element():
    model = standard_model()
    page = "<body><article><h1>T</h1>{}</article></body>"
    for markup, text in (("<p title='it's'>one two</p><p>It's five</p>", "one two\n\nIt's five"),
                         ('<p>one</p><img alt="5" wide" src=x><p>two</p>', "one\n\ntwo"), ('<p a="x>y">one</p>', "one"),
                         ('<p a="x>one</p><p>two</p>', "one\n\ntwo"), ("<p>1 < 2 <3</p>", "1 < 2 <3")):
        assert main_text(page.format(markup), model) == f"T\n\n{text}"
    assert main_text("<html><body><p>one two</p><p>three four</p></body></html>", model) == "one two\n\nthree four"
    assert main_text("<nav><a href=/>Home</a></nav><h1>A</h1><p>one two three</p><footer><p>Imprint</p></footer>", model) == "A\n\none two three"
    long = "<nav><ul><li><a href=/>Home</a></ul></nav><div class=ad>Buy</div><article>" + "<p>word" * 3000 + "</article>"
    assert main_text(long, model).count("word") == 3000


def test_broken_pages_take_linear_time():
    for page in ('<p a="' * 170_000, "<div>" * 8000 + "</b></em>" * 110_000, "<!" * 500_000, "<p " * 300_000, "<p a='x>" * 100_000):
        start = time.process_time()
        parse_page(page)
        assert time.process_time() - start < 5
