"""Language, quality, toxicity and page text on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatwise.llm import content, language, ngram_join, quality, toxicity
from seatwise.llm.words import split_words, windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "a", "é\u00a0x  y\n\ny", "one two\none two\n\none two", "same " * 40, "x" * 5000]


def prose(rng: random.Random, syllables: str, words: int) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


def test_words_and_windows_equal_the_pattern():
    words = split_words(pa.array(ODD_TEXTS))
    found = [bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.stops)]
    assert found == [w for t in ODD_TEXTS for w in WORD.findall(t or "")]
    starts, hashes = windows(words.hashes(), words.first, 2)
    pairs = [tuple(found[s:s + 2]) for s in starts]
    assert len(set(pairs)) == len(set(hashes.tolist()))
    assert len(pairs) == sum(max(0, len(WORD.findall(t or "")) - 1) for t in ODD_TEXTS)


def test_text_counts_equal_a_plain_count():
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(rng.choices("a b c# d|e".split(), k=60)) for _ in range(20)]
    got = quality.text_counts(pa.array(texts))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (got["n_words"][i], got["word_chars"][i]) == (len(words), sum(map(len, words)))
        assert got["n_symbols"][i] == sum(c in "#*$%&|<>" for c in text or "")
        assert got["n_dup_lines"][i] == len(lines) - len(set(lines))
        assert got["n_repeat_words"][i] == len(covered)


def test_damaged_texts_are_outvoted(spark):
    rng = random.Random(5)
    clean = [prose(rng, "ba lo mi ren tos ka", 80) + "." for _ in range(60)]
    damaged = [" ".join(w + "###" for w in clean[k].split()) for k in range(4)] + [" ".join(w + "!!" for w in clean[5].upper().split()) for _ in range(3)]
    rows = [(i, t) for i, t in enumerate(clean + damaged + [None])]
    judged = quality.judge_quality(quality.measure_texts(spark.createDataFrame(rows, "doc_id long, text string")))
    chance = {r["doc_id"]: r["p_good"] for r in judged.collect()}
    assert len(chance) == len(rows)
    assert all(chance[i] >= 0.5 for i in range(60))
    assert [i for i in range(7) if chance[60 + i] >= 0.5] == [], chance


def test_no_texts_to_judge(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert quality.judge_quality(quality.measure_texts(empty)).collect() == []


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": "ba lo mi ren tos ka", "bb": "sch ung ei ver pf ich"}
    rows = [(i, prose(rng, kinds[lang], 40), lang, "x") for i, lang in enumerate(["aa", "bb"] * 30)]
    rows += [(90, None, "aa", "x"), (91, "12 !", "bb", "x"), (92, "ba lo", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    prototypes = language.learn_prototypes(docs, F.col("doc_id") < 30)
    assert list(prototypes) == ["aa", "bb"]
    found = {r["doc_id"]: r for r in language.identify_language(docs, prototypes).collect()}
    assert all(found[i]["lang_pred"] == rows[i][2] for i in range(60))
    assert [found[i]["lang_pred"] for i in (90, 91, 92)] == ["und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language.identify_language(docs, {}).collect()} == {"und"}


@pytest.fixture(scope="module")
def automaton():
    return toxicity.build_lexicon(["idiot", "scum", "grob*", "дурак"])


@pytest.mark.parametrize("word, kind", [
    ("idiot", 2), ("IDIOT!", 2), ("idi0t", 1), ("idiiot", 1), ("idot", 1), ("idit", 1), ("iodit", 0), ("scum", 2), ("scam", 0),
    ("grobian", 2), ("gro", 0), ("...", 0), ("idiotic", 0), ("ldiot", 1), ("diot", 1), ("idiöt", 1), ("«ДУРАК»", 2), ("дурок", 1),
    ("𝔦diot", 1)])
def test_misspelled_terms(automaton, word, kind):
    assert toxicity.match_words(automaton, split_words(pa.array([word.lower()]))).tolist() == [kind]


def test_quotation_weighs_less_than_abuse(automaton):
    # Made-up sentences for the test.
    texts = ["you idiot go away", 'they wrote "idiot" on the wall', 'you idiot , "scum" of all', "“idiot” was the word", None, ""]
    abuse = toxicity.context_features(automaton, pa.array(texts))[:, 0]
    assert abuse[0] > 2 * abuse[1] > 0 and abuse[2] > abuse[0] and abuse[3] == abuse[1]
    assert abuse[4] == abuse[5] == 0


def test_every_telling_term_is_used_and_lookalikes_pass(spark):
    # Made-up words: 300 of them mark toxic texts, and a common harmless one is a letter away from the first.
    terms = ["".join("bdfgklmnprstvz"[n // 14 ** k % 14] + "aeiou"[(n + k) % 5] for k in range(4)) for n in range(300)]
    near = terms[0][:-1] + "y"
    rows = [(f"some words {a} and {b}", 1) for a, b in zip(terms, terms[1:] + terms[:1])] * 5 + [(f"some words and {near}", 0)] * 3000
    found, lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(terms) <= set(found) and len(lexicon.automata) > 1
    asked = split_words(pa.array([" ".join([*terms, near, terms[0][:-1] + "x"])]))
    assert toxicity.match_words(lexicon, asked).tolist() == [2] * 300 + [0, 1]


def test_toxicity_learns_from_usable_labels_only(spark):
    rng = random.Random(2)
    rows = []
    for i in range(120):
        words = prose(rng, "ba lo mi ren tos ka", 40).split()
        if i % 3 == 0:
            words[5] = words[20] = "vermin" if i % 2 else "rotter"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)] + [(999, 1), (500, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels, F.col("doc_id") < 80)
    assert {"vermin", "rotter"} <= set(model.terms)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == 122
    assert all((scores[i] >= 0.5) == (i % 3 == 0) for i in range(80, 120))
    assert scores[500] == scores[501] < 0.5


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="ad">Buy this, now. Really.</div>
<article><h1>Head &amp; line</h1><p>First   part,<br>still <b>first.<p>Second&nbsp;part.</p><aside>Side</aside>
<div class="comments"><p>Reader says no.</p></div><form><input>Mail</form></article><footer>&copy; us</footer></body></html>"""


def test_page_text():
    assert content.main_text(PAGE) == "Head & line\nFirst part, still first.\nSecond part."
    assert content.main_text(None) == content.main_text("") == content.main_text("<nav>x</nav>") == ""
    assert content.main_text("a < b") == "a < b"


def test_page_text_without_an_article_element():
    long = "This is a sentence, with marks. " * 10
    page = f"<body><div><span>Home</span></div><div><section><p>{long}</p><p>Short.</p></section></div></body>"
    assert content.main_text(page) == f"{long.strip()}\nShort."


@pytest.mark.parametrize("around", [
    '<div class="content-sidebar-wrap"><main>{}</main>{}</div>', '<main class="main has-sidebar">{}</main>{}',
    '<div id="search-results">{}</div>{}', '<div class="has-sidebar"><div class="no-comments">{}</div>{}</div>',
    '<div class="header-fixed"><article>{}</article>{}</div>'])
def test_page_text_inside_a_wrapper_named_like_a_side_part(around):
    article = "<p>The river rose, slowly, over the fields. Nobody had seen it so high.</p>" * 3
    side = '<div class="sidebar"><p>Sign up, save money, and more. Today only.</p></div><div>Home</div>'
    text = content.main_text(f"<html><body>{around.format(article, side)}</body></html>")
    assert text.count("The river rose, slowly, over the fields. Nobody had seen it so high.") == 3
    assert "Sign up" not in text


def test_page_text_without_long_comments():
    article = "<div><p>The river rose, slowly, over the fields. Nobody had seen it so high.</p></div>"
    comments = '<div id="comments"><article class="comment">I saw it too, from the hill. It was loud.</article></div>'
    assert "from the hill" not in content.main_text(f"<body>{article}{comments * 3}</body>")


def test_every_page_gets_a_row(spark):
    pages = spark.createDataFrame([(1, PAGE, "u"), (2, None, None), (2, None, None)], "page_id long, html string, text string")
    rows = content.extract_text(pages).collect()
    assert sorted((r["page_id"], r["text"]) for r in rows) == [(1, content.main_text(PAGE)), (2, ""), (2, "")]


def test_sketches_keep_every_similar_pair():
    rng = np.random.default_rng(5)
    for size in (1, 9, 63, 64, 65, 500, 20_000):
        whole = rng.integers(0, 2**63, size, dtype=np.uint64)
        sets = [whole, whole[: -(-size * 8 // 10)], rng.integers(0, 2**63, size, dtype=np.uint64)]
        first = np.cumsum([0, *map(len, sets)])
        table = pa.table({"doc_id": [1, 2, 3], "n_shingles": np.diff(first), "side": [0, 0, 0],
                          "sketch": ngram_join.whole_sketches(np.concatenate(sets), first)})
        found = ngram_join.compare_sketches(table, 80).to_pylist()
        assert {"a": 2, "b": 1} in found
        assert size < 64 or len(found) == 1


def test_names_inside_an_article_do_not_remove_its_parts():
    page = ('<article><h2 id="social-impact">Impact</h2><section id="related-work"><p>Old work, cited here.</p></section>'
            '<p data-id="ad-7">New work, shown there.</p><div class="comments"><p>Nice, really.</p></div></article>')
    assert content.main_text(page) == "Impact\nOld work, cited here.\nNew work, shown there."


def test_broken_tags_cost_no_more_than_their_length():
    body = "<p>First, second.</p>"
    for broken in ("<div data-x='{" + '"a":' * 10000, '<a href="x' + " b" * 50000, '<i "' + "'" * 20001):
        assert content.main_text(body + broken) == "First, second."
    assert content.main_text("<a " * 100000).startswith("<a <a")
