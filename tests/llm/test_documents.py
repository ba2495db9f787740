"""Document operators against plain versions over small rows made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from docketlens.llm import decontamination, line_dedup, minhash, packing, personal_data, quality, substring_dedup

SCHEMA = "doc_id long, text string, hash string, window int"


def frame(spark, texts):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: rng.choice("ab cd efg hij klm no pqr s tu vwxyz é ß".split()) + rng.choice(["", "x", "y", "."])
    passage = " ".join(word() for _ in range(60))
    rows = [" ".join(word() for _ in range(rng.randrange(80))) for _ in range(40)]
    rows += [passage, f"start {passage} end", passage, f"other\n{passage}", "ha " * 50, "ho " + "ha " * 30, "", None, " \t", "one", " ".join(word() for _ in range(20_000))]
    return list(enumerate(rows)) + [(40, passage), (None, passage)]


def test_repeated_passages_match_a_plain_version(spark, texts):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring_dedup.remove_repeated_passages(frame(spark, texts)).collect()}
    words = {i: (t or "").split() for i, t in texts if i is not None}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k:k + 13]), i)
    for i, own in words.items():
        gone = {p for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for p in range(k, k + 13)}
        kept = " ".join(w for p, w in enumerate(own) if p not in gone)
        assert got[i] == (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_lines_stay_only_in_their_first_document(spark):
    docs = frame(spark, [(3, "A common line\nown line three"), (1, " a COMMON line \nshort\na common line"), (2, "short\n\na common line"), (4, None), (5, ""), (None, "a common line")])
    bitmaps = line_dedup.line_keep_bitmaps(docs)
    assert {r.doc_id: (r.n_lines, r.n_dropped) for r in bitmaps.collect()} == {1: (3, 0), 2: (3, 1), 3: (2, 1), 4: (1, 0), 5: (1, 0)}
    kept = line_dedup.keep_lines(docs, bitmaps)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {1: " a COMMON line \nshort\na common line", 2: "short\n", 3: "own line three", 4: None, 5: "", None: "a common line"}


def test_a_line_cut_by_many_partitions_has_one_owner(spark):
    docs = frame(spark, [(i, "the very same line") for i in range(500)])
    dropped = {r.doc_id: r.n_dropped for r in line_dedup.line_keep_bitmaps(docs.repartition(7)).collect()}
    assert dropped == {i: int(i > 0) for i in range(500)}


def test_near_duplicates_match_exact_similarities(spark):
    rng = random.Random(9)
    base = [f"w{rng.randrange(10**6)}" for _ in range(200)]
    rows = {0: base, 1: base[:195], 2: [*base[:100], "changed", *base[101:]], 3: base[:90], 4: base, 5: [], 6: ["one", "two"], 7: ["one", "two"], 8: base * 3}
    got = {r.doc_id: r.group_id for r in minhash.near_duplicates(frame(spark, [*((i, " ".join(w)) for i, w in rows.items()), (9, None)])).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 0, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9}


def test_signatures_estimate_weighted_similarity():
    items = np.arange(1, 301, dtype=np.uint64)
    a, b = np.where(items < 200, 3, 1), np.where(items < 200, 2, 1)
    rows = [minhash.signatures(np.zeros(300, np.int64), items, w, 1, 4000)[0] for w in (a, b)]
    assert abs((rows[0] == rows[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_a_question_with_other_values_is_found(spark):
    items = spark.createDataFrame([(1, "If Ann has 12 apples and buys 5 more at the old market how many apples does Ann have in total"), (2, None), (3, "too short")], "item_id long, text string")
    docs = frame(spark, [
        (1, "Intro. If Bob has 7 apples and buys 9 more at the old market how many apples does Bob have in total, he said."),
        (2, "If Bob has 7 apples and buys 9 more at the old market how many apples does Tim have in total"),
        (3, None), (4, "too short"), (5, items.first().text)])
    assert {(r.doc_id, r.item_id, r.verbatim) for r in decontamination.find_contamination(docs, items).collect()} == {(1, 1, False), (5, 1, True)}
    assert decontamination.find_contamination(docs.limit(0), items.limit(0)).count() == 0


def test_names_of_several_words_stand_for_one(spark):
    ask = "If {0} has 12 apples and buys 5 more at the old market how many apples does {0} have in total"
    items = spark.createDataFrame([(1, ask.format("Ann")), (2, ask.format("Eva Maria Lund").replace("apples", "pears").replace("old", "new"))], "item_id long, text string")
    docs = frame(spark, [(1, ask.format("Mary Jane")), (2, ask.format("Bo").replace("apples", "pears").replace("old", "new")),
                         (3, "If Mary Jane has 12 apples and buys 5 more at the old market how many apples does Mary Ellen have in total")])
    short = spark.createDataFrame([(5, "Does Ann Lee own 3 of the red boats here")], "item_id long, text string")
    pairs = lambda docs, items: {(r.doc_id, r.item_id, r.verbatim) for r in decontamination.find_contamination(docs, items).collect()}
    assert pairs(docs, items) == {(1, 1, False), (2, 2, False)}
    assert pairs(frame(spark, [(1, "They asked Does Ann Lee own 3 of the red boats here or not")]), short) == {(1, 5, True)}


def test_exact_copies_are_found_whatever_their_words(spark):
    questions = ["What is the capital of France?", "Who wrote the novel Pride and Prejudice in 1813?",
                 "Compute 12 + 7 + 9 + 15 + 22 + 31 + 4 and then divide it by 5",
                 "Which of Anna, Boris, Carla, Dmitri, Elena, Fritz, Greta, Hugo, Irene and Jonas was born in May 1950?"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = frame(spark, [(i, f"they then asked {q} and went on") for i, q in enumerate(questions)]
                 + [(8, "What is the capital of Spain?")])
    assert {(r.doc_id, r.item_id, r.share, r.verbatim) for r in decontamination.find_contamination(docs, items).collect()} == {(i, i, 1.0, True) for i in range(4)}


def test_plain_and_disguised_personal_data():
    text = "x@y.org, é 10.0.0.1 and 4111 1111 1111 1111 or +1 (555) 010-9999; ann dot lee at example dot com; bоb＠example．com"
    plain, added = personal_data.find_spans(text)
    assert {k: [text[a:b] for a, b in v] for k, v in plain.items()} == {
        "email": ["x@y.org"], "ip": ["10.0.0.1"], "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"]}
    assert [text[a:b] for a, b in added["email"]] == ["ann dot lee at example dot com", "bоb＠example．com"]
    assert personal_data.find_spans("look at the dot there")[1]["email"] == []


def test_written_emails_count_by_their_own_signs():
    # Addresses made up for the test.
    found = lambda text: [text[a:b] for a, b in personal_data.find_spans(text)[1]["email"]]
    for address in ("ann [at] firm [dot] nl", "ann at firm dot dev", "ann (at) firm.jp", "ann@firm dot ch", "ann @ firm.com"):
        assert found(f"mail {address}, please") == [address]
    assert found("see us at example.com") == found("a dot; see us at example.com") == []
    assert found("look at home.ann at firm dot nl") == ["home.ann at firm dot nl"]


def test_time_grows_with_the_text_only():
    from time import perf_counter
    from docketlens.llm.personal_data import find_spans
    long = ["QUJD" * 250_000, "a." * 500_000, "+1 " * 300_000, "ann@firm.example " * 60_000]
    for text in long:
        start = perf_counter()
        plain, added = find_spans(text + " write to bob [at] firm [dot] nl")
        assert perf_counter() - start < 20 and len(added["email"]) == 1 and len(plain["email"]) == text.count("@")


def test_personal_data_of_odd_rows(spark):
    rows = personal_data.find_personal_data(frame(spark, [(1, None), (None, "a@b.c"), (2, "")])).collect()
    assert {(r.doc_id, r.n_email, r.spans) for r in rows} == {(1, 0, ""), (None, 1, "email:0:5"), (2, 0, "")}


def test_packing_is_an_exact_round_trip(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = [(i, t) for i, t in texts if i is not None][:-1] + [(900, "It's \"quoted\"—É, don't <|endoftext|>x 12.5%")]
    rows = packing.pack_documents(frame(spark, docs), tokenizer_path=path, keep_ids=True).collect()
    for doc_id, text in docs:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) / 2048 * 1.1 + 1


def test_quality_on_held_out_documents(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choice(["plain", "words", "in", "a", "row."]) for _ in range(60))
    docs = [(i, good() if i % 3 else good().upper().replace(" ", "!! ")) for i in range(240)] + [(998, None), (999, "")]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)] + [(998, None)], "doc_id long, quality int")
    rows = quality.score_quality(frame(spark, docs), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 240]
    assert len(rows) == 242 and held and all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    assert {r.score for r in quality.score_quality(frame(spark, docs[:3]), labels.limit(0)).collect()} == {0.5}


def test_blocks_of_long_documents_lose_no_link(spark, monkeypatch):
    rng = random.Random(4)
    base = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    # A chain of texts, each like its neighbours but unlike the ends, beside other texts.
    rows = [" ".join([f"new{i}-{k}" for k in range(18 * i)] + base[18 * i:]) for i in range(12)]
    rows += [" ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for _ in range(5)]
    bags = [{tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for t in rows]
    groups = list(range(len(rows)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if len(a & b) >= 0.8 * len(a | b):
                old, new = max(groups[i], groups[j]), min(groups[i], groups[j])
                groups = [new if g == old else g for g in groups]
    monkeypatch.setattr(minhash, "OUTSIDE_SHINGLES", 500)
    monkeypatch.setattr(minhash, "MEMBER_SHINGLES", 900)
    got = {r.doc_id: r.group_id for r in minhash.near_duplicates(frame(spark, list(enumerate(rows)))).collect()}
    assert len(set(groups)) < len(rows) and got == dict(enumerate(groups))


def test_values_are_sorted_within_their_texts_only():
    import numpy as np

    from docketlens.llm.words import sorted_within

    text, values = np.array([0, 0, 0, 2, 3, 3]), np.array([9, 1, 4, 0, 7, 5], dtype=np.uint64)
    assert sorted_within(text, values).tolist() == [1, 4, 9, 0, 5, 7] and values[0] == 9
    assert sorted_within(text[:0], values[:0]).tolist() == []
