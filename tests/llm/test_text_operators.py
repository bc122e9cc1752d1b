"""Text operators against brute-force versions, exact round trips and planted cases.

All texts, names, numbers and credentials below are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pseudotrail.llm import (
    importance, licence_rules, ngram_join, pieces, quality_rules, queries, repeated_passages, surrogates,
    token_store, toxicity,
)
from pseudotrail.llm.words import split_words, window_hashes

SCHEMA = "doc_id long, text string, word string, key long, n_words long, ids string"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice(["ka", "lo", "mi", "ter", "sun", "vé"]) for _ in range(draw.randint(1, 5))) for _ in range(words)]


def table(spark, texts):
    """Texts with ids from 0, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, text, "x", 1, None, None) for k, text in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "one", "word " * 500, "x" * 5000, "é b\x0bc  d\r\n" * 40, "a.b,c!? \U0001f600 <|endoftext|>"]


def test_quality_measures_equal_a_direct_count(spark):
    texts = [*ODD, " ".join(prose(1, 80)), "a b c a b c a b\na b c\n\na b c\n# | x", "a a a a"]
    rows = quality_rules.judge(table(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        m = row.quality.measures
        assert (m.n_words, m.word_chars, m.n_dup_lines, m.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize("period", repeated_passages.DIFFERENCE_COVERS)
def test_difference_covers_reach_every_shift(period):
    cover = repeated_passages.DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [4, 9, 35])
def test_repeated_passages_equal_brute_force(spark, window):
    passage, base = prose(2, 60), prose(3, 150)
    texts = [*ODD, " ".join(base), " ".join(base), " ".join(prose(4, 33) + passage + prose(5, 20)),
             " ".join(prose(6, 7) + passage), " ".join(prose(7, 34)), " ".join(prose(8, 40) * 2)]
    split = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(w[k:k + window]) for w in split for k in range(len(w) - window + 1))
    rows = repeated_passages.remove_repeated_passages(table(spark, texts), window=window).orderBy("doc_id").collect()
    for words, row in zip(split, rows):
        gone = {k + j for k in range(len(words) - window + 1) if seen[tuple(words[k:k + window])] > 1 for j in range(window)}
        assert row.kept_text == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (row.n_words, row.n_removed) == (len(words), len(gone))


def test_a_link_that_is_neither_texts_smallest_joins_their_classes():
    # Texts 1, 10, 11 and 2 form a chain; each is similar to its neighbours only.
    rows = pd.DataFrame([(key, np.arange(at, at + 10), 0, 0, 0) for at, key in enumerate((1, 10, 11, 2))],
                        columns=["key", "ngrams", "block", "first", "second"])
    links = ngram_join._compare(0.8)(rows)
    assert sorted(links.itertuples(index=False, name=None)) == [(1, 1, 1), (2, 1, 1), (10, 1, 2), (11, 1, 2)]


def test_similar_texts_equal_brute_force(spark):
    texts = [None, "", "a b", "a b"]
    for group in range(6):
        base = prose(10 + group, 120)
        for copy in range(5):
            changed = list(base)
            for k in range(copy * group):
                changed[(k * 37 + copy) % 120] = f"new{copy}{k}"
            texts.append(" ".join(changed))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()) for w in ((t or "").split() for t in texts)]
    linked = lambda a, b: bool(sets[a]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if linked(a, b):
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = [new if c == old else c for c in classes]
    rows = ngram_join.similar_texts(table(spark, texts)).orderBy("doc_id").collect()
    assert [row.class_id for row in rows] == classes
    assert [row.n_links for row in rows] == [
        len({texts[b] for b in range(len(texts)) if texts[b] != texts[a] and linked(a, b)}) for a in range(len(texts))]


def test_stages_judge_rows_with_null_and_repeated_ids_by_their_texts(spark, tmp_path):
    a, b, c, d, leak = (" ".join(prose(700 + k, 60)) for k in range(5))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, c), (5, d), (3, d), (None, c), (7, leak), (7, a + " end"), (None, leak + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(None, b), (5, c), (3, d), (7, leak), (7, a + " end")])
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_leaked(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, clean)) == Counter(row for row in rows if leak not in row[1])


def test_licence_rules_need_their_order(spark):
    mit = "Permission is hereby granted" + licence_rules.SENTENCES[7][28:] + ":\n\n" + licence_rules.SENTENCES[8] + "."
    texts = ["Text.\nReleased under the MIT License.\nMore", mit, licence_rules.SENTENCES[8] + ". " + licence_rules.SENTENCES[7] + ".",
             "We like the MIT License a lot.", "Licensed under the Apache License,\nVersion 2.0."]
    found = [row.licence_scan.licences for row in licence_rules.scan(table(spark, texts)).orderBy("doc_id").collect()]
    assert found[:4] == [["MIT"], ["MIT"], [], []]


def test_every_licence_is_found_as_its_notice_is_usually_wrapped(spark):
    wanted, texts = [], []
    for name, rule in licence_rules.RULES:
        for first, later in (("", ""), ("# ", "# "), (" * ", " * "), ("  * ", "    "), ("// ", "// ")):
            lines = [textwrap.fill(licence_rules.SENTENCES[k] + ".", 70, initial_indent=first, subsequent_indent=later) for k in rule]
            texts.append("\n".join(["/* Copyright 2020 A. Holder.", *lines, first + "More text */"]))
            wanted.append(name)
    texts += ["// SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note OR MIT)\nint x;", "It is not\nreleased under the MIT License."]
    found = [row.licence_scan.licences for row in licence_rules.scan(table(spark, texts)).orderBy("doc_id").collect()]
    assert [(name, names, text) for name, text, names in zip(wanted, texts, found) if names != [name]] == []
    assert found[-2:] == [["GPL-2.0-only", "MIT"], []]


def test_a_notice_counts_for_its_longest_rule(spark):
    two, three = (" ".join(licence_rules.SENTENCES[k] + "." for k in rule) for rule in ((14, 15), (14, 15, 16)))
    texts = [three, two, f"{two}\n{three}", f"{three}\n{two}", f"{three}\n{three}",
             "                Apache License\n          Version 2.0, January 2004\n  http://www.apache.org/licenses/\n\n  TERMS"]
    found = [row.licence_scan.licences for row in licence_rules.scan(table(spark, texts)).orderBy("doc_id").collect()]
    both = ["BSD-2-Clause", "BSD-3-Clause"]
    assert found == [["BSD-3-Clause"], ["BSD-2-Clause"], both, both, ["BSD-3-Clause"], ["Apache-2.0"]]


def test_token_store_reads_back_whole_encodings(spark, tmp_path):
    from tokenizers import Tokenizer

    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    texts = [*ODD, "Don't STOP, Größe été. naïve' 12³ İstanbul ΣΑΣ été ª", *(" ".join(prose(k, 50)) for k in range(20))]
    token_store.write_tokens(table(spark, texts).repartition(3), str(tmp_path / "store"), file, 2)
    rows = token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(file), 0
    for text, row in zip(texts, rows, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.tokens, row.start) == (ids, start)
        start += len(ids)


def test_words_merged_together_equal_words_merged_alone():
    scores = {piece: -float(k) for k, piece in enumerate(["a", "b", "ab", "aa", "ba", "aba", "abab", "bb"])}
    model = pieces.Pieces({piece: k for k, piece in enumerate(scores)}, scores, list(range(100, 356)))
    words = ["".join(word) for n in range(1, 9) for word in product("ab", repeat=n)] + ["abc", "ab" * 40]
    folded = {word: np.frombuffer(ids, np.int32).tolist() for word, ids in model.fold_all(words)}
    assert folded == {word: model.fold(word) for word in words}
    assert dict(model.fold_all([])) == {}


def test_pieces_equal_the_library_and_decode_exactly(spark):
    from sentencepiece import SentencePieceProcessor

    file = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    model, library = pieces.Pieces.read(file), SentencePieceProcessor(model_file=file)
    texts = [*ODD[1:], " two  spaces \r\n{\r\n}\t x", "abc" * 100, *(" ".join(prose(k, 60)) for k in range(5))]
    rows = pieces.decode(pieces.encode(table(spark, texts), model), model).orderBy("doc_id").collect()
    assert [row["ids"] for row in rows] == [library.encode(text) for text in texts]
    assert [row.decoded for row in rows] == texts


def test_decoding_needs_no_python_in_tasks_and_marks_broken_characters(spark):
    model = pieces.Pieces({"▁a": 0, "é": 1}, {"▁a": 0.0, "é": 0.0}, list(range(100, 356)))
    # Byte pieces with characters cut off or damaged on purpose.
    raw = [b" ok", b" \xe2\x82", b" \xffA\xc3", b" \xf0\x9fA", b" \xed\xa0\x80", b""]
    rows = [[0, 1], None, *([100 + byte for byte in text] for text in raw)]
    decoded = pieces.decode(spark.createDataFrame([(k, ids) for k, ids in enumerate(rows)], "k int, ids array<int>"), model)
    assert [row.decoded for row in decoded.orderBy("k").collect()] == [
        "aé", None, *(text.decode(errors="replace")[1:] for text in raw)]
    assert "Python" not in decoded._jdf.queryExecution().executedPlan().toString()


def test_viterbi_fold_finds_the_best_path(spark):
    scores = {"a": -1.0, "b": -1.0, "c": -1.0, "ab": -1.5, "bc": -1.2, "abc": -4.0}
    model = pieces.Pieces({piece: k for k, piece in enumerate(scores)}, scores, list(range(100, 356)), merges=False)
    words = spark.createDataFrame([("abc",), ("aabcab",), ("cab",)], "word string")
    assert {row.word: [list(scores)[k] for k in row["ids"]] for row in pieces.fold_words(words, model).collect()} == {
        "abc": ["a", "bc"], "aabcab": ["a", "a", "bc", "ab"], "cab": ["c", "ab"]}


def test_surrogates_keep_format_and_stay_apart(spark):
    texts = ["Mail ann.lee@mail.example.com or +1 (555) 555-0101 12.34.56.78 now", "ANN.LEE@mail.example.com, card 4111 1111 1111 1111",
             'password=0a1b2c3d4e5f6a7b and token = "abcdef0123456789"', "Maria Keller met Mr. Keller", "Nothing here, 3.14 or 2024."]
    texts += [f"user{k}@example.org 10.0.{k}.1" for k in range(200)]
    done = surrogates.anonymise(table(spark, texts), "key").cache()
    assert surrogates.collisions(done).count() == 0
    rows = done.orderBy("doc_id").collect()
    assert rows[4].text == texts[4] and rows[0].text.endswith(" now")
    found = [{e.kind: e.surrogate for e in row.entities} for row in rows]
    assert found[0]["email"] == found[1]["email"] and found[3]["first"] in surrogates.FIRST_NAMES["female"]
    digits = found[1]["card"].replace(" ", "")
    assert surrogates._check_digit(digits[:-1]) == int(digits[-1])
    assert all(e.value not in row.text for row in rows for e in row.entities)


@pytest.mark.parametrize("phone", ["+33 61 23 45 67", "(030) 1234 5678", "+491701234567", "+1 555 555 0101", "555-555-0101"])
def test_every_form_of_phone_number_is_replaced(phone):
    text, found = surrogates.replace_entities(f"Call {phone} now", b"k")
    assert [kind for kind, _, _ in found] == ["phone"] and found[0][1] not in text and len(text) == len(phone) + 9


@pytest.mark.parametrize("text, value", [
    ("password=Summer!2024x", "Summer!2024x"), ("password=Tr0ub4dor&3x, then", "Tr0ub4dor&3x"),
    ("aws_secret_access_key=wJalr/K7MDENG+bPx", "wJalr/K7MDENG+bPx"), ('{"dbPassword": "two words, one"}', "two words, one"),
    ("API-KEY: a@b.example/c1", "a@b.example/c1"), ("pwd=hunter2.", "hunter2")])
def test_secrets_are_replaced_whole(text, value):
    new, found = surrogates.replace_entities(text, b"k")  # credentials made up for the test
    assert [(kind, old) for kind, old, _ in found] == [("secret", value)]
    assert len(new) == len(text) and not any(part in new for part in re.findall(r"\w{3,}", value))


def test_names_are_found_by_many_first_names():
    for text in ("Jennifer Keller", "Dr. Jennifer Keller", "Ольга Иванова", "Νίκος Παππάς"):
        new, found = surrogates.replace_entities(f"{text} came", b"k")
        assert [kind for kind, _, _ in found] == ["first", "name"] and text.split()[-1] not in new
        assert len({g for _, *pair, _ in [(0, *found[0][1:], 0)] for x in pair for g, names in surrogates.FIRST_NAMES.items() if x in names}) == 1
    assert surrogates.replace_entities("Ольга пришла. Jennifer left. The secret: be kind. max_tokens=2048", b"k")[1] == []
    names = [name for names in surrogates.FIRST_NAMES.values() for name in names]
    assert len(names) == len(set(names)) > 800


def test_small_formats_are_permuted():
    values = [tuple(surrogates.permute([a, b, c], [5, 3, 4], b"k")) for a in range(5) for b in range(3) for c in range(4)]
    assert len(set(values)) == 60 and max(map(max, values)) == 4


def test_resampling_prefers_texts_like_the_target(spark):
    texts = [" ".join(prose(k, 60)) for k in range(60)] + [" ".join(f"zz{k}{j % 3}" for j in range(60)) for k in range(40)]
    rows = importance.resample(table(spark, texts), spark.range(30), share=0.6).orderBy("doc_id").collect()
    assert [row.selected for row in rows] == [True] * 60 + [False] * 40


def test_all_good_labels_count_towards_the_target(spark, tmp_path):
    docs = spark.range(21_000).selectExpr("id doc_id", "concat('w', id, ' x', id % 7) text")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 quality").write.parquet(f"{tmp_path}/labels.parquet")
    # Where every text is a target, none is more like the target than another.
    assert queries.resample_by_importance(spark, str(tmp_path)).where("log_weight != 0").count() == 0


def test_kth_highest(spark):
    values = [random.Random(1).gauss(0, 1) for _ in range(500)] + [0.5] * 20
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 7, 200, 520):
        assert importance.kth_highest(frame, k) == sorted(values, reverse=True)[k - 1]


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark):
    insults = ["grumblefool", "snotwort"]
    texts, toxic = [], []
    for k in range(400):
        bad = k % 4 == 0
        words = prose(k, 30) + ([insults[k % 8 // 4]] if bad else [])
        # The made-up labels blame one group more often than chance.
        words += ["muslims"] if bad and k % 3 else []
        texts.append(" ".join(words))
        toxic.append(int(bad))
    texts += ["the muslims went home", "the christians went home"]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(k, t) for k, t in enumerate(toxic) if k % 5], "doc_id long, toxic int")
    fair = [row.score for row in toxicity.score(docs, toxicity.train(docs, labels)).orderBy("doc_id").collect()]
    blunt = [row.score for row in toxicity.score(docs, toxicity.train(docs, labels, fairness=0.0)).orderBy("doc_id").collect()]
    assert np.mean([(fair[k] >= 0.3) == toxic[k] for k in range(0, 400, 5)]) > 0.9
    assert abs(fair[-2] - fair[-1]) < abs(blunt[-2] - blunt[-1])


def test_window_hashes_tell_windows_apart():
    import pyarrow as pa

    words = next(split_words(pa.array(["a b c a b", "b c"])))
    starts, hashes = window_hashes(words.hashes(), words.bounds, 2)
    assert starts.tolist() == [0, 1, 2, 3, 5] and hashes[0] == hashes[3] and hashes[1] == hashes[4] and len(set(hashes)) == 3
    assert zlib.crc32(words.text(0).encode()) == zlib.crc32(b"a b c a b")
