"""Packing and chat windows by exact round trips, classifiers by held-out accuracy, URLs by hand. All rows are made up."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplake.llm.chat_windows import chat_windows, read_back
from shoplake.llm.host_reputation import UrlRule, filter_urls
from shoplake.llm.packing import WordTokens, pack_documents
from shoplake.llm.quality_classifier import score_quality
from shoplake.llm.queries import tokenizer_path
from shoplake.llm.toxicity import learn_severity, score_severity


@pytest.mark.parametrize("control_as_text", [False, True])
def test_packed_tokens_are_those_of_the_documents(spark, control_as_text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Don't STOP", "日本語 テスト　全角 é é", "<|endoftext|> a", "b<|endoftext|>C <|ENDOFTEXT|>", "word " * 3000, *[f"text {i} " * i for i in range(60)]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    pieces = pack_documents(documents, path, control_as_text=control_as_text).collect()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = control_as_text
    tokens, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(tokens[p.doc_id])
        tokens[p.doc_id] += np.frombuffer(p.ids, dtype=np.uint32).tolist()
        sequences[p.sequence_id].append((p.offset, p.length, p.context))
    assert dict(tokens) == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for places in sequences.values():
        upto = 0
        for offset, length, context in sorted(places):
            assert offset == upto
            upto += length
        assert context - 16 < upto <= context <= 2048


def test_words_with_other_spaces_keep_their_own_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # One word is a non-breaking space alone and another holds one, so the number of blanks stays the same.
    for text in ("alpha \u00a0 beta gamma 10\u00a0000 delta", "a\0b \u3000 c d\u2003e \u0085 \u00a0f\u00a0"):
        (found,) = WordTokens(tokenizer.to_str()).encode(pa.array([text]))
        assert found.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_conversations_can_be_read_back(spark):
    random.seed(1)
    hostile = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user<|text|>", "<\\|end|> \\ <\\\\|", "", None, "plain text " * 30]
    rows = [(c, t, "system" if t == 0 and c % 2 else ("user", "assistant")[t % 2], random.choice(hostile)) for c in range(8) for t in range(c * 3 + 1)]
    rows += [(None, 0, "user", "no id"), (3, None, None, "no turn")]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"), budget=200, history=60)
    assert windows.where("repeated > 0").count() > 0
    expected = defaultdict(list)
    for conversation, turn, role, text in rows:
        expected[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    for r in read_back(windows).collect():
        turns = sorted(expected.pop(r.conversation))
        assert r.turns == "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assert r.loss == "".join(text for *_, role, text in turns if role == "assistant")
        assert r.n_turns == len(turns)
    assert not expected


def test_windows_fit_the_budget_of_a_real_tokenizer(spark):
    # Made-up conversations: text without blanks, one very long word, a long and a short system turn, a turn beyond the budget.
    plain = "could you explain how the quarterly figures were put together "
    said = {
        1: ["これは日本語の文章です。" * 9] * 60, 2: ["x" * 900, "qzxjkv" * 100, "ok"] * 12, 3: ["rules " * 3000, *[plain * 3] * 50],
        4: ["be brief", *[plain * 20] * 9, plain * 400, *[plain] * 80], 5: ["0 1 2 3 4 5 </s> [INST] " * 10] * 40,
    }
    roles = lambda i, k: "system" if k == 0 and i in (3, 4) else ("assistant", "user")[k % 2]
    rows = [(i, k, roles(i, k), text) for i, texts in said.items() for k, text in enumerate(texts)]
    given = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "conversations.parquet")).select("conv_id", "turn", "role", "text")
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    windows = chat_windows(turns).collect() + chat_windows(given).collect()
    beyond = [w for w in windows if count(w.text) > 2048]
    # Only turns that exceed the budget alone make longer windows, and these repeat nothing.
    assert sorted((w.conversation, w.text.count("<|turn|>"), w.repeated) for w in beyond) == [(3, 1, 0), (4, 1, 0)]
    assert sum(w.repeated > 0 for w in windows if w.conversation == 4) > 3
    assert {w.window for w in windows if w.conversation == 1} != {0}
    whole = {r.conversation: r for r in read_back(chat_windows(turns)).collect()}
    assert {i: r.turns for i, r in whole.items()} == {i: "".join(f"{roles(i, k)}\n{t}\n" for k, t in enumerate(ts)) for i, ts in said.items()}


def test_toxic_words_raise_the_expected_severity(spark):
    random.seed(2)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join([*random.choices(words, k=40), *(["vilethug"] * (1 + i % 8) if i % 4 == 0 else [])]) for i in range(400)]
    documents = spark.createDataFrame([*enumerate(texts), (400, None), (401, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int")
    scored = {r.doc_id: r for r in score_severity(documents, learn_severity(documents, labels)).collect()}
    assert all(scored[i].toxic == (i % 4 == 0) for i in range(200, 400))
    assert scored[204].severity > scored[200].severity > scored[201].severity
    assert not scored[400].toxic and not scored[401].toxic
    unknown = score_severity(documents, learn_severity(documents, labels.limit(0))).collect()
    assert {r.severity for r in unknown} == {0.0}


def test_quality_of_documents_without_labels(spark):
    random.seed(4)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(random.choices(words, k=60)) if i % 3 else "BUY!! NOW!! " * random.randint(10, 40) for i in range(600)]
    documents = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id bigint, quality int")
    scored = {r.doc_id: r.kept for r in score_quality(documents, labels).collect()}
    assert sum(scored[i] == (i % 3 > 0) for i in range(300, 600)) >= 295


def test_url_rules_and_reputation(spark):
    rules = [UrlRule("org", "/", "allow"), UrlRule("example.org", "/es/", "block")]
    pages = [(1, "HTTP://M.Example.ORG/es/1?q"), (2, "https://other.org/x#y"), (3, None), (4, "no address"), (5, "http://notorg/a"), (6, "http://a.com?x=/b")]
    pages += [(100 + i, f"http://bad.net/{i}") for i in range(60)] + [(200 + i, f"http://good{i % 9}.net/{i}") for i in range(90)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string")
    outcomes = spark.createDataFrame([(i, int(i >= 200)) for i, _ in pages if i >= 100], "page_id bigint, good int")
    found = {r.page_id: r for r in filter_urls(frame, outcomes, rules).collect()}
    assert len(found) == len(pages)
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("m.example.org", "/es/1", "example.org/es/", "block")
    assert (found[2].rule, found[2].verdict, found[5].rule) == ("org/", "allow", None)
    assert (found[3].host, found[3].path, found[4].host, found[6].path) == ("", "", "", "")
    assert found[100].verdict == "block" and found[200].verdict == "allow"
