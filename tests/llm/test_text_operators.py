"""Text operators on small made-up documents, against brute force or known answers.

All names, numbers, credentials and addresses below are invented for the tests.
"""

from __future__ import annotations

import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import decontamination, language, mixing, near_duplicates, outliers, pages, quality, scoring, secret_scan
from starmart.llm import personal_data as personal
from starmart.session import new_work_dir

DOCS = "doc_id bigint, text string, lang string, source string, component string, score int"


def documents(spark, texts, lang="en", source="a"):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, source, "x", 1) for i, t in enumerate(texts)], DOCS)


def prose(rng, n, words=400):
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def brute_components(texts, width, percent):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in range(len(texts))}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups_equal_brute_force(spark, width):
    rng = random.Random(width)
    texts = [None, "", " \n\t", "one", "One", "one two", "a b c", "A B\nc"]
    for _ in range(12):
        base = prose(rng, rng.randrange(40, 120))
        texts += [" ".join(base)] * 3 + [" ".join(edited(rng, base, rng.randrange(1, 8))) for _ in range(6)]
    texts.append(" ".join(prose(rng, 30_000, 9_000)))
    got = near_duplicates.near_duplicate_groups(documents(spark, texts), shingle_words=width, percent=80).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == brute_components(texts, width, 80)


def test_large_group_of_near_copies_equals_brute_force(spark):
    rng = random.Random(5)
    base, texts = prose(rng, 120), []
    for _ in range(8 * near_duplicates.RARE):
        words = list(base)
        for _ in range(rng.randrange(3, 16)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(60)}"
        texts.append(" ".join(words))
    got = near_duplicates.near_duplicate_groups(documents(spark, texts), shingle_words=2, percent=80).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == brute_components(texts, 2, 80)


def test_near_duplicates_without_rows_or_ids(spark):
    empty = documents(spark, []).limit(0)
    assert near_duplicates.drop_near_duplicates(empty).columns == empty.columns
    rows = documents(spark, ["same words here", "same words here"]).union(documents(spark, ["same words here"]))
    nameless = rows.withColumn("doc_id", F.when(F.col("doc_id") == 1, F.col("doc_id")))
    assert [r.doc_id for r in near_duplicates.drop_near_duplicates(rows).collect()] == [0]
    groups = near_duplicates.near_duplicate_groups(nameless).collect()
    assert sorted((r.id is None, r.component) for r in groups if r.id) == [(False, 1)] and len(groups) == 3


def test_benchmark_passages_are_found_and_clean_documents_left_alone(spark):
    rng = random.Random(1)
    items = [" ".join(prose(rng, n, 5_000)) for n in (20, 40, 40, 90)] + ["too short", None]
    clean = [" ".join(prose(rng, 200, 5_000)) for _ in range(20)]
    leaking = [f"{clean[i]} {items[i].upper()} {clean[i + 1]}" for i in range(4)] + [items[1]]
    near = " ".join([*clean[5].split(), *items[3].split()[:-2], "other", "end"])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = documents(spark, [*clean, *leaking, near, None, "", "too short"])
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(20, 0), (21, 1), (22, 2), (23, 3), (24, 1), (25, 3)}
    assert {r.doc_id: r.start_word for r in found}[20] == 200
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 6


def test_language_profiles_tell_languages_apart(spark):
    english = ["the cat and the dog went to the house with them", "this is what they would have thought of that"]
    german = ["der hund und die katze gingen in das haus", "das ist was sie sich dabei gedacht haben und nicht"]
    learned = documents(spark, english * 3).union(documents(spark, german * 3, "de"))
    profiles = language.learn_profiles(learned.union(documents(spark, [None, "x"], None)))
    assert profiles.languages == ["de", "en"]
    tests = documents(spark, ["they went with the other", "und die anderen haben das nicht", None, "", "12 + 34 !?"])
    found = [r.f for r in tests.orderBy("doc_id").select(language.identify_language(F.col("text"), profiles).alias("f")).collect()]
    assert [f.lang for f in found] == ["en", "de", "und", "und", "und"]
    assert all(0 <= f.score <= 1 for f in found)
    nothing = language.learn_profiles(learned.limit(0))
    assert nothing.identify("text") == ("und", 0.0)


def test_secrets_are_scanned_once_per_content_and_rules(spark, monkeypatch):
    key = "AKIA" + "Z" * 16
    texts = [f"é PassWord = 'abcdefgh1' {key}", "token: short", "f" * 31 + " " + "0f" * 16, None, f"é PassWord = 'abcdefgh1' {key}"]
    ledger = new_work_dir(spark, "test-ledger")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.scan_history(documents(spark, texts), ledger).collect()}
    assert found == {
        0: [("assign", 2, 23), ("access", 25, 45)], 1: [], 2: [("hex", 32, 64)], 3: [], 4: [("assign", 2, 23), ("access", 25, 45)],
    }
    contents = lambda: spark.read.parquet(ledger).groupBy("rules").count().collect()
    assert [tuple(r) for r in contents()] == [(1, 4)]
    secret_scan.scan_history(documents(spark, [*texts, "new"]), ledger)
    assert [tuple(r) for r in contents()] == [(1, 5)]
    secret_scan.scan_history(documents(spark, texts), ledger, rules=2)
    assert sorted(tuple(r) for r in contents()) == [(1, 5), (2, 4)]


def test_personal_data_equals_plain_patterns():
    rng = random.Random(2)
    pieces = ["a@b.c", "@", "x.y%+1@d-e.f.g", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "+1 (222) 333-4444",
              "+", "-", " ", ".", "é", "7", "00", "+49 30 1234567", "a@b@c.de", "4111111111111111", "\n"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    for _ in range(3_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
        got = [s for s in personal.personal_spans(text, personal._anchors()) if s[0] in personal.BASE_KINDS]
        assert got == expected, text


def test_personal_data_is_masked(spark):
    texts = ["write to a.b@c.org or +1 222 333 4444", "ftp://me:pw@host.org/x IBAN GB82 WEST 1234 5698 7654 32.", None, "", "clean"]
    got = documents(spark, texts).orderBy("doc_id").select(personal.mask_personal_data(F.col("text"))).collect()
    assert [r[0] for r in got] == ["write to [EMAIL] or [PHONE]", "ftp://[LOGIN]/x IBAN [IBAN].", None, "", "clean"]


def test_budget_is_met_exactly_where_lengths_allow():
    rng = np.random.default_rng(0)
    for _ in range(50):
        lengths = np.sort(rng.choice(np.arange(1, 400), 60, replace=False))
        counts = rng.integers(1, 30, 60)
        budget = int(rng.integers(0, (lengths * counts).sum()))
        take = mixing.fit_budget(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        assert 0 <= budget - (lengths * take).sum() < lengths[0] + 2
    assert mixing.fit_budget(np.array([7]), np.array([3]), 20).tolist() == [2]
    assert mixing.targets([10, 10, 0], [5, 2, 1]) == [pytest.approx(100 / 7), pytest.approx(40 / 7), 0]
    assert mixing.targets([1, 99], [5, 2]) == [3, 97]


def test_sources_reach_their_targets(spark):
    rng = random.Random(3)
    docs = documents(spark, [" ".join(prose(rng, rng.randrange(0, 60))) for _ in range(600)] + [None, ""])
    source = F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit("c"), F.lit(None)), (F.col("doc_id") % 4 + 1).cast("int"))
    docs = docs.withColumn("source", source)
    plan = mixing.mix_plan(docs)
    sums = plan.groupBy("target", "source_size").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 1 for r in sums) and sum(r.target for r in sums) == pytest.approx(sum(r.source_size for r in sums))
    assert plan.agg(F.max("copies")).first()[0] <= 3
    assert sorted(plan.collect()) == sorted(mixing.mix_plan(docs.repartition(5)).collect())
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "copy"] and mixed.count() == plan.agg(F.sum("copies")).first()[0]
    assert mixing.mix_plan(docs.limit(0)).count() == 0


def test_text_statistics_equal_brute_force_and_junk_is_rejected(spark):
    rng = random.Random(4)
    good = [" ".join(prose(rng, rng.randrange(60, 300), 3_000)) for _ in range(200)]
    odd = [None, "", "  ", "a b c a b c", "x\nx\n\ny\r\nx", "é# $%", "a a a a", "one two"]
    junk = [" ".join(f"{w}%%%&&&" for w in prose(rng, 100, 3_000)) for _ in range(5)] + ["la " * 500]
    texts = [*odd, *good, *junk]
    rows = {r.doc_id: r for r in outliers.judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = list(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 600 else None
        lines = [line for line in (text or "").split("\n") if line.strip()]
        r = rows[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert r.n_dup_lines == len(lines) - len(set(lines)) and r.n_repeat_words == len(covered)
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    first_junk = len(odd) + len(good)
    assert all(rows[i].kept for i in range(len(odd), first_junk))
    assert not any(rows[i].kept for i in [*range(len(odd)), *range(first_junk, len(texts))])


PAGE = ("<html><head><title>t</title></head><body><nav><ul><li><a href=/a>home</a><li>menu</ul></nav><!-- <p>no -->"
        "<div class='ad'>buy {0}</div><article><h1>title {0}</h1><p>body  &amp;\n <b>bold</b> {1}<br>more<p>second {1}</article>"
        "<div id=comments><p>nice {0}</div><script>if (a < b) x('<p>')</script><footer>&copy; site</footer></body></html>")


def test_main_text_of_pages(spark):
    rng = random.Random(5)
    html = [PAGE.format(" ".join(prose(rng, 4)), " ".join(prose(rng, 40))) for _ in range(60)]
    labeller = pages.fit_labeller(html[:40])
    test = [*html[40:], None, "", "<", "<nav>menu</nav>"]
    got = [r[0] for r in documents(spark, test).orderBy("doc_id").select(pages.extract_main_text(F.col("text"), labeller)).collect()]
    for page, text in zip(html[40:], got):
        title, body = re.search("title ([^<]*)<", page)[1], re.search("</b> ([^<]*)<br", page)[1]
        assert text == f"title {title}\n\nbody & bold {body} more\n\nsecond {body}"
    assert got[20:22] == ["", ""]


@pytest.mark.parametrize(
    "start",
    [
        "<head><meta charset='utf-8'><title>hidden</title><script>'<p>'</script><body>",
        "<head><!-- <p> --><title>hidden</title>\n",
        "<head><title>hidden</title></head><svg>",
    ],
)
def test_elements_without_end_tag_do_not_hide_the_page(start):
    blocks = pages.leaf_blocks(f"<html>{start}<p>first</p><p>second</p><script>hidden")
    assert [block.text for block in blocks] == ["first", "second"]


def test_quality_model_separates_held_out_documents(spark):
    rng = random.Random(6)
    texts = [" ".join(prose(rng, 80)) if i % 2 else " ".join([rng.choice(["ha", "ho"])] * 80) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 150)] + [(None, 1), (5_000, 0)], "doc_id bigint, quality int")
    docs = documents(spark, [*texts, None, ""])
    model = quality.learn_quality(docs, labels)
    scores = [r[0] for r in docs.orderBy("doc_id").select(quality.quality_score(F.col("text"), model)).collect()]
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(150, 200)]) > 0.95
    assert all(0 <= s <= 1 for s in scores) and scores[200] == scores[201]
    assert quality.learn_quality(docs, labels.limit(0)).scores(["any"])[0] == 0.5


@pytest.mark.parametrize("width", [2, 3])
def test_scores_follow_counts_of_other_documents(spark, width):
    texts = ["the cat sat", "the cat ran", "The dog", None, "", "zebra", "so the cat ran off", "the cat ran and the cat ran"]
    rows = {r.doc_id: r for r in scoring.score_documents(documents(spark, texts), width=width).collect()}
    words = [(t or "").lower().split() for t in texts]
    for i, own in enumerate(words):
        others = [w for j, w in enumerate(words) if j != i]
        total = sum(map(len, others))

        def held(run):
            return sum(o[k : k + len(run)] == run for o in others for k in range(len(o)))

        def chance(run):
            if len(run) == 1:
                return max(held(run), 1) / total
            return held(run) / held(run[:-1]) if held(run) else 0.4 * chance(run[1:])

        score = sum(np.log(chance(own[max(0, k + 1 - width) : k + 1])) for k in range(len(own)))
        assert rows[i].n_words == len(own)
        assert rows[i].log_probability == (pytest.approx(score / len(own)) if own else None)


def test_rare_words_do_not_predict_each_other(spark):
    """Made-up junk of words that occur once must score below prose, however many such words there are."""
    rng = random.Random(7)
    junk = [" ".join(f"JUNK{rng.randrange(10**12)}" for _ in range(2_000)) for _ in range(60)]
    texts = [*[" ".join(prose(rng, 100)) for _ in range(40)], *junk]
    rows = scoring.score_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert max(r.log_probability for r in rows[40:]) < min(r.log_probability for r in rows[:40])


@pytest.mark.parametrize("part", ["<a ", "<svg>x", "<div class=a>x", '<a "', "<a '<b \"", "<div>x</p>"])
def test_broken_pages_take_time_in_proportion_to_their_length(part):
    def seconds(n):
        start = time.perf_counter()
        pages.leaf_blocks(part * n)
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(80_000) < 40 * max(seconds(10_000), 0.01)


def test_without_declared_articles_everything_but_surroundings_is_main_text(spark):
    rows = spark.createDataFrame([(1, "<nav>Menu</nav><p>First</p><p>Second</p>"), (2, None)], "page_id int, html string")
    for sample in (rows, rows.limit(0)):
        texts = rows.select(pages.extract_main_text(F.col("html"), pages.learn_labeller(sample)).alias("text"))
        assert [row.text for row in texts.collect()] == ["First\n\nSecond", ""]


def test_rows_that_share_an_id_are_searched_one_by_one(spark):
    rng = random.Random(11)
    item, other = (" ".join(prose(rng, 30)) for _ in range(2))
    docs = spark.createDataFrame([(1, f"{other} tail"), (1, f"intro {item}"), (2, "x " * 60), (3, None)], "doc_id int, text string")
    items = spark.createDataFrame([(7, item), (8, "one two")], "item_id int, text string")
    found = decontamination.find_benchmark_passages(docs, items).collect()
    assert [(row.doc_id, row.item_id, row.similarity, row.start_word) for row in found] == [(1, 7, 1.0, 1)]
    assert decontamination.find_benchmark_passages(docs, items.limit(0)).isEmpty()
    assert decontamination.find_benchmark_passages(docs.limit(0), items).isEmpty()
