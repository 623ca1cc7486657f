"""Document operators against brute force, on rows made up here: copies, edits, quotes, odd and empty texts."""

import math
import random
import re
from collections import Counter

import pytest

from shoplake.llm import near_duplicates as near_duplicates_module
from shoplake.llm.components import components
from shoplake.llm.decontamination import build_index, contamination, drop_contaminated, find_matches
from shoplake.llm.near_duplicates import MARGIN, SKETCH_SIZE, THRESHOLD, drop_near_duplicates, finer_groups, near_duplicates
from shoplake.llm.quality_rules import STATISTICS, judge, keep_good, text_statistics
from shoplake.llm.repeated_passages import remove_repeats
from shoplake.llm.sharding import assign_shards

SCHEMA = "doc_id bigint, text string, n_words int, rule string"
BLANK_WORDS = r"[^\x20\x09-\x0D]+"


def made_up_rows():
    random.seed(3)
    vocabulary = ["the", "of", "Ärger", "naïve", "x1", "don't", "日本", *[f"w{i}" for i in range(400)]]
    text = lambda n: " ".join(random.choices(vocabulary, k=n))
    base, passage = text(200), text(40)
    rows = [base, base, base.upper(), base.replace("w1", "w2", 1), base + " end", text(60) + " " + passage, passage + "\n" + text(70)]
    rows += [None, "", " \t\n", "one", "one two", "same line\nsame line\n\nother", "a b c a b c a b c " * 9, text(5000) + " " + passage]
    rows += [text(n) for n in (4, 5, 6, 12, 13, 14, 300)]
    rows += [rows[-1], "<b>|&%$#*</b> \x0b\x0c x"]
    return list(enumerate(rows)), passage


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()[0]


@pytest.fixture(scope="module")
def documents(spark, rows):
    # Columns with the names of results must not get in the way.
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], SCHEMA)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_text_statistics(documents, rows):
    def expected(text):
        text = text or ""
        words = re.findall(BLANK_WORDS, text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(BLANK_WORDS, x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    found = {r.doc_id: tuple(r[c] for c in STATISTICS) for r in text_statistics(documents).collect()}
    assert found == {i: expected(t) for i, t in rows}


def test_rules_are_learned_from_labels(spark):
    clean, junk = "plain words in a row " * 3, "buy& now$ cheap# "
    texts = [(i, " ".join(f"{w}{i % 7}{k}" for k, w in enumerate((junk if i % 4 == 0 else clean).split() * 8))) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400) if i % 3], "doc_id bigint, quality int")
    verdicts = {r.doc_id: r.kept for r in judge(docs, labels).collect()}
    assert verdicts == {i: i % 4 != 0 for i in range(400)}
    assert all(r.kept != r.base_failed for r in judge(docs, labels.limit(0)).collect())


def test_rows_that_share_an_id_are_dropped_one_by_one(spark):
    clean = [" ".join(f"{name}{k}" for k in range(60)) for name in "abcd"]
    rows = [(1, clean[0]), (1, "too short"), (None, clean[1]), (None, "too short"), (None, None), (2, clean[2]), (2, clean[2]), (3, clean[3])]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = keep_good(documents, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert kept.columns == documents.columns
    assert Counter(map(tuple, kept.collect())) == Counter(r for r in rows if len(r[1] or "") > 9)
    items = spark.createDataFrame([(1, "too short")], "item_id int, text string")
    assert Counter(map(tuple, drop_contaminated(documents, items).collect())) == Counter(r for r in rows if r[1] != "too short")


def test_near_duplicates(documents, rows):
    sets = {}
    for i, text in rows:
        words = re.findall(BLANK_WORDS, lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    kept = drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if component[i] == i}


def test_pages_of_one_template_are_told_apart_from_near_copies(spark, monkeypatch):
    """Made-up pages share three fifths of their words; every tenth also has a copy with one other word."""
    monkeypatch.setattr(near_duplicates_module, "BLOCK_SHINGLES", 5_000)
    template = [f"menu{i}" for i in range(180)]
    pages = {10 * i: template + [f"page{i}word{j}" for j in range(120)] for i in range(200)}
    copies = {i + 1: [*words[:-1], "changed"] for i, words in pages.items() if i % 100 == 0}
    rows = spark.createDataFrame([(i, " ".join(words)) for i, words in (pages | copies).items()], "id bigint, text string")
    groups = finer_groups(rows).collect()
    assert {(r.id, r.group) for r in groups} == {(i, i // 10 * 10) for c in copies for i in (c, c - 1)}
    found = near_duplicates(rows, "id")
    assert {r.id: r.component_id for r in found.collect()} == {i: i // 10 * 10 for i in pages | copies}


def test_a_hub_and_long_chains_are_connected(spark):
    edges = [(0, i) for i in range(1, 3000)] + [(i, i + 1) for i in range(5000, 5040)] + [(7000, 6990), (6990, 6995), (1, 1)]
    found = components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b")
    expected = {i: 0 for i in range(1, 3000)} | {i: 5000 for i in range(5001, 5041)} | {7000: 6990, 6995: 6990}
    assert {r.node: r.component for r in found.collect()} == expected


def test_estimates_seldom_reject_a_true_pair():
    # Of a large document and three quarters of it, the shared values of a sketch are binomially distributed.
    share, n = THRESHOLD / 100, SKETCH_SIZE
    least = n * share - MARGIN * math.sqrt(n * share * (1 - share))
    assert sum(math.comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(math.ceil(least))) < 5e-6


def test_copies_that_share_an_id_are_kept_once(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(5, a), (5, a), (5, b), (None, b), (7, a + " end"), (None, c), (None, c), (None, None), (None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(5, a), (5, b), (None, c), (None, None), (None, None)])


def test_repeated_passages(documents, rows):
    words = {i: re.findall(BLANK_WORDS, t or "") for i, t in rows}
    owner = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            owner.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if owner[tuple(w[k : k + 13])] < i for j in range(13)}
        expected[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    found = remove_repeats(documents).collect()
    assert {r.doc_id: (r._n_words, r._n_removed, re.findall(BLANK_WORDS, r.text or "")) for r in found} == expected
    assert {r.rule for r in found} == {"x"}


def test_benchmark_phrases(spark, documents, rows):
    passage = made_up_rows()[1].split()
    items = spark.createDataFrame([(1, " ".join(passage[:15]).upper()), (2, "nowhere to be found"), (3, "one two"), (4, None), (5, ""), (None, "a b c a b c")], "item_id int, text string")
    found = {r.doc_id: r for r in contamination(documents, items).collect()}
    assert len(found) == len(rows)
    assert {i for i, r in found.items() if "1" in r["items"]} == {5, 6, 14}
    assert {i for i, r in found.items() if "3" in r["items"]} == {11}
    assert all(r.contaminated == (r.n_hit > 0) for r in found.values())
    # The item without an id is found, but not named.
    assert (found[13].n_hit, found[13]["items"], found[13].contaminated) == (81, [], True)


def test_proximity_matches(spark):
    index = build_index(spark.createDataFrame([(1, "Alpha new beta, gamma delta"), (2, "delta gamma beta alpha")], "doc_id bigint, text string"))
    items = spark.createDataFrame([(7, "alpha beta gamma delta")], "item_id int, text string")
    assert not [r for r in find_matches(index, items).collect() if r.matches]
    near = [r for r in find_matches(index, items, slop=1).collect() if r.matches]
    assert [(r.id, r.matches[0]["item"]) for r in near] == [(1, "7")]


def test_shards_depend_on_keys_alone(documents):
    placed = assign_shards(documents, [1.0] * 5).collect()
    again = {r.doc_id: r.shard for r in assign_shards(documents.where("doc_id % 2 = 0"), [1.0] * 5).collect()}
    assert all(again.get(r.doc_id, r.shard) == r.shard for r in placed)
    assert all(r.grown_shard in (r.shard, 5) for r in placed)
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_repetitive_items_are_found_like_any_other(spark):
    # Made-up tables of equal or alternating words, in the benchmark and in the documents.
    same, two = "0 " * 20_000, " ".join(random.Random(1).choices("01", k=3000))
    texts = ["0 " * 200_000, "x " + "0 " * 9, "x " + "0 " * 10 + "y " * 40, two * 3, "0 1 " * 30, "1 " + "0 " * 11 + "1"]
    tests = [("a", same), ("b", same), ("c", two), ("d", "0 1 " * 500), (None, "y " * 12)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = contamination(documents, spark.createDataFrame(tests, "item_id string, text string")).collect()
    windows = {n: {tuple(t.split()[k : k + 10]) for k in range(len(t.split()) - 9)} for n, t in tests}
    for row in found:
        words = texts[row.doc_id].split()
        held = [tuple(words[k : k + 10]) for k in range(len(words) - 9)]
        every = set().union(*windows.values())
        hit = {k + j for k, w in enumerate(held) if w in every for j in range(10)}
        names = sorted(n for n, w in windows.items() if n and w & set(held))
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (len(words), len(hit), names, bool(hit))


def test_columns_named_like_our_own_are_kept(spark):
    texts = [" ".join(f"{name}{k}" for k in range(60)) for name in "aabc"]
    taken = "_row string, _batch string, _n_words string"
    documents = spark.createDataFrame([(i, t, "r", "b", "n") for i, t in enumerate(texts)], f"doc_id bigint, text string, {taken}")
    items = spark.createDataFrame([(1, texts[3])], "item_id int, text string")
    kept = [
        drop_near_duplicates(documents), drop_contaminated(documents, items), keep_good(documents, spark.createDataFrame([], "doc_id bigint, quality int")),
    ]
    assert [sorted(r.doc_id for r in k.collect()) for k in kept] == [[0, 2, 3], [0, 1, 2], [0, 1, 2, 3]]
    assert all(k.columns == documents.columns and {(r._row, r._batch, r._n_words) for r in k.collect()} == {("r", "b", "n")} for k in kept)
    cut = remove_repeats(documents)
    assert {(r.doc_id, r._row, r._batch, r._n_words, r._n_removed) for r in cut.collect()} == {(i, "r", "b", 60, 60 * (i == 1)) for i in range(4)}


def test_empty_tables(documents):
    none = documents.limit(0)
    assert near_duplicates(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert text_statistics(none).count() == 0
    assert assign_shards(none, [1.0, 2.0]).count() == 0
    assert build_index(none).count() == 0
