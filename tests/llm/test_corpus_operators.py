"""Near copies, repeats, leaks, links, mixing and sharding against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from seatwise.llm import leaks, links, mixing, ngram_join, repeats, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string"


def passages(seed: int) -> list[tuple[int | None, str | None]]:
    """Made-up documents: random words, copies with a few edits, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = rng.choices(words, k=150)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(40):
        text = list(base) if i % 2 else rng.choices(words, k=rng.randint(1, 130))
        for _ in range(rng.randint(0, 4) if i % 2 else 0):
            text[rng.randrange(len(text))] = rng.choice(words)
        if i % 5 == 0:
            cut = rng.randint(0, 60)
            text[3:3] = base[cut:cut + rng.choice([49, 50, 51, 70])]
        rows.append((i * 7 % 41, " ".join(text)))
    return rows + [(50, None), (51, ""), (52, " \n"), (53, "W1 w2"), (54, "w1  w2"), (55, "w1"), (56, rows[1][1])]


def test_repeated_passages_equal_brute_force(spark):
    rows = passages(1)
    words = {i: WORD.findall(t or "") for i, t in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    want = {}
    for i, found in words.items():
        gone = {j for k in range(len(found) - 49) if first[tuple(found[k:k + 50])] < i for j in range(k, k + 50)}
        want[i] = (len(found), len(gone), " ".join(w for j, w in enumerate(found) if j not in gone))
    got = repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want
    assert any(n for _, n, _ in want.values())


def test_repeats_of_repeated_rows_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (None, text)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r["doc_id"] or 99, r["n_removed"]) for r in got) == [(1, 0), (1, 0), (99, 60)]
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).collect() == []


@pytest.mark.parametrize("n, share", [(3, 90), (5, 80)])
def test_jaccard_groups_equal_brute_force(spark, n, share):
    rows = passages(n)
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    links_of, group = Counter(), {i: i for i in sets}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b])]
    for a, b in pairs:
        links_of[a] += 1
        links_of[b] += 1
    for _ in rows:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    got = ngram_join.jaccard_groups(spark.createDataFrame(rows, DOCS), n, share).collect()
    assert len(got) == len(rows) and pairs
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in got} == {
        i: (len(s), group[i], links_of[i]) for i, s in sets.items()}


def test_one_per_group_keeps_rows_without_words(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, None), (4, "")], DOCS)
    assert sorted(r["doc_id"] for r in ngram_join.one_per_group(docs).collect()) == [1, 3, 4]
    assert ngram_join.one_per_group(docs.limit(0)).collect() == []


def test_benchmark_items_are_found_when_reworded(spark):
    rng = random.Random(9)
    words = [f"t{i}" for i in range(3000)]
    items = [rng.choices(words, k=rng.randint(12, 60)) for _ in range(12)]
    rows = []
    for i in range(48):
        text = rng.choices(words, k=rng.randint(60, 200))
        if i % 4 == 0:
            passage = list(items[i // 4])
            if i % 8 == 0:
                passage[len(passage) // 2] = "another"
            text[20:20] = passage
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame([*rows, (90, None), (91, ""), (92, "short")], DOCS)
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)] + [(98, None), (99, " ")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in leaks.find_leaks(docs, benchmark).collect()}
    assert found == {(4 * k, k) for k in range(12)}
    assert leaks.without_leaks(docs, benchmark).count() == 51 - 12
    assert leaks.find_leaks(docs, benchmark.limit(0)).collect() == []
    assert leaks.find_leaks(docs.limit(0), benchmark).collect() == []


def test_exact_copies_are_found_however_many_items(spark):
    # Made-up benchmark of 3,000 items; every tenth stands word for word in a made-up document.
    rng = random.Random(8)
    words = [f"w{i}" for i in range(6000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(15, 60)))) for i in range(3000)]
    docs = [(i, " ".join([*rng.choices(words, k=rng.randint(0, 70)), text, *rng.choices(words, k=40)])) for i, text in items[::10]]
    found = leaks.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i, _ in docs}


def test_url_parts_and_rules(spark):
    urls = {"https://WWW.Example.net/en/1?x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
            "http://a.net": ("a.net", "", None, None), "http://a.net/x#y": ("a.net", "/x", "net/", "block"),
            "x://notexample.com/de/": ("notexample.com", "/de/", None, None), "no scheme": ("", "", None, None),
            "http://example.com/de/a://b": ("example.com", "/de/a://b", "example.com/de/", "block"), None: ("", "", None, None)}
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id int, url string, html string")
    rows = {r["url"]: r for r in links.judge_urls(pages).collect()}
    assert len(rows) == len(urls)
    for url, (host, path, rule, verdict) in urls.items():
        assert (rows[url]["host"], rows[url]["path"], rows[url]["rule"]) == (host, path, rule)
        assert rows[url]["verdict"] == (verdict or rows[url]["verdict"]) and rows[url]["verdict"] in ("allow", "block")


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    # Made-up pages: one site links to a blocked host, the other is linked from a trusted one.
    pages = spark.createDataFrame([
        ("https://good.org/fr/a", '<a href="https://friend.info/x">x</a>'), ("https://friend.info/x", ""),
        ("https://farm.biz/1", "<a class=b href='https://bad.net/buy'>x</a>"), ("https://bad.net/buy", None),
        ("https://lonely.io/", "")], "url string, html string")
    verdicts = {r["host"]: r["verdict"] for r in links.judge_urls(pages).collect()}
    assert verdicts == {"good.org": "allow", "friend.info": "allow", "farm.biz": "block", "bad.net": "block", "lonely.io": "allow"}
    assert links.judge_urls(pages.limit(0)).collect() == []


def test_links_without_a_scheme_lead_to_other_hosts(spark):
    html = '<a href="//b.org/x?u=http://c.org">x</a> <a href=//b.org>x</a> <a href="/own//path">x</a>'
    edges = links.host_edges(spark.createDataFrame([("a.org", html)], "host string, html string")).collect()
    assert [tuple(e) for e in edges] == [("a.org", "b.org", 2)]


def test_mix_meets_the_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]) if i % 3 else "a", rng.randint(0, 90)) for i in range(300)]
    rows += [(400, "b", None), (401, "tiny", 1)]
    got = mixing.curriculum(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    sizes, taken, target = Counter(), Counter(), {}
    source = {i: s for i, s, _ in rows}
    for r in got:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"] and all(0 <= p <= 1 for p in r["positions"])
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    want, full = {}, set()
    while True:  # hand out the budget by weight until no source is above twice its size
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        want = {s: 2 * sizes[s] if s in full else rest * weight[s] / sum(weight[x] for x in order if x not in full) for s in order}
        above = {s for s in order if want[s] > 2 * sizes[s] + 1e-9}
        if not above:
            break
        full |= above
    assert len(got) == len(rows)
    for s in order:
        assert target[s] == pytest.approx(want[s])
        assert taken[s] == pytest.approx(want[s], abs=1)


def test_schedules_are_inverted_exactly(spark):
    schedule = ((0.0, 1.0), (0.5, 3.0), (1.0, 0.0))
    shares = [0.0, 0.1, 4 / 7, 0.9, 1.0]
    times = [r["t"] for r in spark.createDataFrame([(s,) for s in shares], "s double").select(
        mixing.due_time(schedule, F.col("s")).alias("t")).collect()]

    def passed(t: float) -> float:
        return (t + 2 * t * t if t <= 0.5 else 1 + 3 * (t - 0.5) - 3 * (t - 0.5) ** 2) / 1.75

    assert [passed(t) for t in times] == pytest.approx(shares)


def test_training_order_keeps_columns_and_repeats_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 1.0), (2, "d e", "x", 2.0), (3, None, None, None), (4, "f", None, 0.0)],
                                 "doc_id long, text string, source string, target double")
    rows = mixing.training_order(docs).collect()
    assert Counter(r["doc_id"] for r in rows)[1] >= 1 and 3 not in {r["doc_id"] for r in rows}
    assert rows[0].asDict().keys() == {"doc_id", "text", "source", "target"}
    assert mixing.training_order(docs.limit(0)).collect() == []


def test_shards_are_gapless_and_stable(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("old").alias("shard")).unionByName(
        spark.createDataFrame([(None, "x"), (None, "x"), (5, "x")], "doc_id long, shard string"))
    rows = sharding.assign_shards(docs).collect()
    assert len(rows) == 3003
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = docs.where("doc_id is not null").select(sharding.rendezvous(["doc_id"], [1.0] * 16).alias("a"),
                                                    sharding.rendezvous(["doc_id"], [1.0] * 17).alias("b")).where("a != b").collect()
    assert {r["b"] for r in moved} == {16} and 100 < len(moved) < 260
    heavy = docs.groupBy(sharding.rendezvous(["doc_id"], [3.0, 1.0]).alias("s")).count().orderBy("s").collect()
    assert heavy[0]["count"] == pytest.approx(2250, rel=0.06)
    assert sharding.assign_shards(docs.limit(0)).collect() == []
