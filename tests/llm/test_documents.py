"""Text-corpus operators on small rows, against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panelstar.llm import (
    decontamination,
    license_scan,
    near_duplicates,
    packing,
    phrase_fingerprint,
    secret_scan,
    token_counts,
    toxicity,
)
from panelstar.llm.tokens import byte_tokens, encode_all, vocabulary_path

ODD = ["", None, " ", "a  b", "x \n y\n", "é" * 3000, "word " * 5000, "don't <|endoftext|>", "a\n\n b"]


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeghilmnorst", k=rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts, more="", values=()):
    rows = [(i, x, *values) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id bigint, text string{more}")


def test_ids_equal_those_of_the_tokenizers_library():
    path = vocabulary_path()
    whole = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    mark = "<|endoftext|>"
    texts = [*ODD, words(1, 300), f"end {mark} next", f"{mark}{mark} a  {mark}\n b {mark} ", f"<|{mark}|> é{mark[:-1]}"]
    for text, ids in zip(texts, encode_all(texts, path), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_piece_without_gaps(spark):
    docs = frame(spark, [*ODD, *(words(i, 40 * i) for i in range(40))], ", length int", (5,))
    rows = packing.pack_documents(docs, size=256, with_ids=True).collect()
    sequences, texts = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    total = sum(r.length for r in rows)
    assert len(sequences) <= total / 256 * 1.05 + 1
    for r in docs.collect():
        ids = b"".join(x for _, x in sorted(texts[r.doc_id]))
        assert ids == encode_all([r.text], vocabulary_path())[0] + np.array([2], "<u4").tobytes()


def test_planner_uses_each_piece_once():
    rng = random.Random(3)
    counts = Counter(rng.randint(1, 100) for _ in range(3000))
    used = Counter()
    for times, lengths in packing.plan_sequences(counts, 100):
        assert sum(lengths) <= 100
        used.update({n: times * k for n, k in Counter(lengths).items()})
    assert used == counts


def test_packing_an_empty_table(spark):
    assert packing.pack_documents(frame(spark, [])).count() == 0


def test_section_tokens_add_up(spark):
    rows = token_counts.section_token_counts(frame(spark, ODD)).collect()
    total = Counter()
    for r in rows:
        total[r.doc_id] += r.n_tokens
    assert [total[i] for i in range(len(ODD))] == [len(x) // 4 for x in encode_all(ODD, vocabulary_path())]


def test_an_added_token_counts_once_in_its_section(spark):
    rows = token_counts.section_token_counts(frame(spark, ["a\n<|endoftext|>\nb"])).collect()
    assert [r.n_tokens for r in sorted(rows, key=lambda r: r.section)] == [2, 2, 1]


def test_crossing_tokens_follow_the_rule():
    ends, bounds = np.array([2, 5, 6]), np.array([3, 6])
    assert token_counts.attribute_tokens(ends, bounds, "starts")[0].tolist() == [2, 1]
    assert token_counts.attribute_tokens(ends, bounds, "ends")[0].tolist() == [1, 2]


def test_secrets_equal_plain_expressions(spark):
    # Invented credentials.
    texts = [
        *ODD,
        "token = 'abcdef0123' x",
        "Api-key: none, API_KEY=zzzzzz; token=token:abcdefgh",
        "é AKIA" + "Q7" * 9 + "\n" + "deadbeef" * 4,
        "passwd: short\nsecret:\nabcdefgh",
    ]
    found = frame(spark, texts).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("s"))
    for r in found.collect():
        expected = []
        for order, rule in enumerate(secret_scan.RULES):
            for m in re.finditer(f"(?a){rule.head}({rule.body}+)", texts[r.doc_id] or ""):
                if len(m[1]) >= rule.least:
                    expected.append((m.start(), order, rule.kind, m.end()))
        assert [tuple(x) for x in r.s] == [(k, a, b) for a, _, k, b in sorted(expected)]


def test_no_line_of_a_private_key_is_left(spark):
    # Invented keys: random letters in the shape of real ones.
    lines = ["".join(random.Random(i).choices("ABCDwxyz0189+/", k=64)) for i in range(5)] + ["Qx7+Ab=="]
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0A1B", ""]
    keys = [
        "\n".join([first, *lines, last]),
        "\r\n".join([first, *fields, *lines, last]),
        "\\n".join([first, *lines, last]),
        "\n  > ".join([first, *lines, last]),
        "\n".join([first, *lines]),
        "\n".join([first, *fields, *lines]),
        "\\n".join([first, *lines]),
        first,
    ]
    texts = [f"é before\n{x}\nAnd after, in words.\n" for x in keys]
    texts.append("\n".join([keys[4], "Between them.", keys[0], "End"]))
    found = frame(spark, texts).select("doc_id", secret_scan.redacted(F.col("text")).alias("text")).collect()
    for r in found[:-1]:
        assert r.text == "é before\n[secret]\nAnd after, in words.\n"
    assert found[-1].text == "[secret]\nBetween them.\n[secret]\nEnd"


def test_license_phrases_and_notices(spark):
    notice = next(x for x in license_scan.NOTICES if "redistribution" in x)
    texts = [*ODD, "the MIT\nLicense, and mit license", words(5, 200) + " " + notice.replace("forms", "shape"), "license mit"]
    rows = {r.doc_id: r for r in license_scan.license_matches(frame(spark, texts)).collect()}
    first = rows[len(ODD)]
    assert (first.n_base, first.first_word, first.last_word, first.base_labels) == (2, 1, 4, "mit")
    assert rows[len(ODD) + 1].labels == "bsd" and rows[len(ODD) + 1].n_base == 0
    assert rows[len(ODD) + 2].labels == "" and rows[0].first_word is None


def test_fingerprints_tell_edited_texts_from_others():
    one, other = words(1, 400), words(2, 400)
    edited = one[:-800] + other[:800]
    a, b, c = map(phrase_fingerprint.fingerprint, (one, edited, other))
    assert phrase_fingerprint.likeness(a, b) > 0.4 > 0.1 > phrase_fingerprint.likeness(a, c)
    assert phrase_fingerprint.likeness(a, a) == 1 and phrase_fingerprint.fingerprint("") == ""
    assert phrase_fingerprint.likeness("", a) == 0


@pytest.mark.parametrize("ids", [[], [7], [*range(30), 2**60, 2**60 + 1, -5, 3, 3, None]])
def test_texts_are_compared_in_order(spark, ids):
    rows = [(x, [*ODD, *(words(i, 50) for i in range(40))][i], i) for i, x in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, copy int").repartition(3)
    got = phrase_fingerprint.compared_in_order(docs, lambda text, following: following[:5] + text)
    ordered = sorted(((x, text or "") for x, text, _ in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = []
    for (x, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        other = following[:5] + text
        marks = [phrase_fingerprint.fingerprint(t) for t in (text, other, following)]
        near = [phrase_fingerprint.likeness(marks[0], m) for m in marks[1:]]
        want.append((x, len(text), hashlib.sha256(other.encode()).hexdigest(), *marks[:2], *near))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_near_duplicate_classes_equal_brute_force(spark):
    texts = [*ODD, ""]
    for i in range(12):
        base = words(i, 120).split()
        texts += [" ".join(base)] * 2
        for changed in (1, 3, 30):
            copy = base.copy()
            copy[10 : 10 + changed] = ["other"] * changed
            texts.append(" ".join(copy))
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            if (a or "") == (b or "") or near_duplicates.similarity(a or "", b or "") >= 0.8:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    found = {r.doc_id: r.class_id for r in near_duplicates.classes_by_id(frame(spark, texts)).collect()}
    assert found == {i: root(i) for i in range(len(texts))}


def test_copies_with_a_line_repeated_a_hundred_times_share_a_class(spark):
    texts = []
    for i in range(40):
        text, line = words(600 + i, 150), words(700 + i, 25)
        texts += [text, "\n".join([text, *[line] * 100])]
    assert near_duplicates.similarity(*texts[:2]) >= near_duplicates.SIMILAR
    found = near_duplicates.classes_by_id(frame(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_copies_and_texts_of_no_use_are_left_out_before_a_shuffle(spark):
    # Ten copies of each of 2,000 texts; every second text is wanted, from its first document.
    rows = spark.range(20_000).selectExpr("id AS doc_id", "unhex(md5(string(id % 2000))) AS key")
    chosen = rows.where("doc_id < 2000 AND doc_id % 2 = 0")
    likely = near_duplicates.likely_among(rows, chosen)
    found = [r.doc_id for r in likely.collect()]
    assert set(range(0, 2_000, 2)) <= set(found)
    assert len(found) < 1_050
    assert "hashpartitioning(doc_id" not in likely._jdf.queryExecution().toString()


def test_reworded_benchmark_items_are_found(spark):
    items = [words(100 + i, 30) for i in range(20)]
    reworded = items[3].split()
    reworded[4], reworded[11], reworded[17] = "quite", "other", "words"
    texts = [*ODD, words(1, 90) + " " + items[0].upper(), words(2, 50) + " " + " ".join(reworded), words(3, 300)]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None)], "item_id bigint, text string")
    found = decontamination.find_leaks(frame(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(len(ODD), 0), (len(ODD) + 1, 3)}
    assert decontamination.find_leaks(frame(spark, texts), benchmark.where("item_id = 99")).count() == 0


def test_an_item_in_a_third_of_all_documents_is_found(spark):
    items = [words(200 + i, 20) for i in range(5)]
    copies = [items[2]] * 50
    inside = [f"{words(300 + i, 7 + i)} {items[2]} {words(400 + i, 12)}" for i in range(50)]
    others = [words(500 + i, 40) for i in range(200)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontamination.find_leaks(frame(spark, [*copies, *inside, *others]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 2) for i in range(100)]
    assert all(r.common == 1 and 0 < r.cosine < 1.001 for r in found)


def test_sums_of_stretches_equal_plain_sums():
    rng = np.random.default_rng(5)
    rows, number = rng.standard_normal((40, 3)), rng.integers(0, 40, 200)
    for starts in (np.array([0]), np.array([0, 1, 4, 60, 61, 199]), np.arange(200)):
        wanted = [rows[x].sum(axis=0) for x in np.split(number, starts[1:])]
        assert np.allclose(decontamination.sums_of(rows, number, starts), wanted)
    assert decontamination.sums_of(rows, number[:0], np.arange(0)).shape == (0, 3)


def test_latent_directions_are_fitted_on_every_document(spark, monkeypatch):
    item, fitted, fit = words(950, 20), [], decontamination.latent_axes

    def note(docs, *args):
        fitted.append(docs.count())
        return fit(docs.limit(1), *args)

    monkeypatch.setattr(decontamination, "latent_axes", note)
    text = F.repeat(F.lit(f"{item} {words(951, 80)} "), 150)
    docs = spark.range(300).select(F.col("id").alias("doc_id"), text.alias("text"))
    decontamination.find_leaks(docs, spark.createDataFrame([(0, item)], "item_id bigint, text string"))
    assert fitted == [300]


def test_a_place_with_the_answer_counts_beside_a_longer_one_without(spark):
    item = words(800, 20).split()
    without, answered = item[:14], item[:8] + item[15:]
    text = " ".join([*without, words(801, 150), *answered, words(802, 60)])
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id bigint, text string")
    found = decontamination.find_leaks(frame(spark, [text, " ".join(without)]), benchmark).collect()
    assert [(r.doc_id, r.common, r.answer) for r in found] == [(0, 0.65, 1.0)]


def test_leaking_documents_go_whatever_their_id(spark, scratch):
    item, clean = words(900, 30), [words(901, 60), words(902, 60)]
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, f"{item} end"), (None, clean[0]), (1, f"start {item}"), (1, clean[1]), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()
    assert {tuple(r) for r in left} == {(None, clean[0]), (1, clean[1]), (2, None)}


@pytest.mark.parametrize("pair", [("abcde", "ace"), ("aab", "ba"), ("xyz", ""), ("abab", "baba")])
def test_common_subsequence(pair):
    a, b = ([x.encode() for x in text] for text in pair)
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    assert decontamination.common_subsequence(a, b) == table[-1][-1]


def test_toxicity_on_held_out_rows(spark):
    # Invented insults among invented words.
    insults = ["blorkface", "zumplehead", "grickling"]
    texts = [
        " ".join(random.Random(i).sample(words(i, 60).split(), 60) + ([insults[i % 3]] * 2 if i % 4 == 0 else []))
        for i in range(400)
    ]
    texts = [" ".join(random.Random(i).sample(x.split(), len(x.split()))) for i, x in enumerate(texts)]
    labelled = spark.createDataFrame([(x, int(i % 4 == 0)) for i, x in enumerate(texts[:300])], "text string, toxic int")
    model = toxicity.fit_toxicity(labelled)
    docs = frame(spark, [*texts[300:], *ODD], ", prediction int, features string", (1, "kept"))
    rows = toxicity.with_toxicity(docs, model).collect()
    assert all((r.score >= 0.7) == (r.doc_id < 100 and r.doc_id % 4 == 0) for r in rows)
    assert all(r.prediction == 1 and r.features == "kept" for r in rows)


def test_classes_of_many_edited_copies_equal_all_pairs(spark):
    """Copies edited in different places: many are alike only through others, not through a hub."""
    rng, base, texts = random.Random(11), words(50, 150).split(), []
    for i in range(120):
        copy = list(base)
        for at in rng.sample(range(len(copy)), rng.randint(0, 4)):
            copy[at] = f"edit{i}"
        texts.append(" ".join(copy))
    classes = list(range(len(texts)))
    for i, one in enumerate(texts):
        for j in range(i):
            if near_duplicates.similarity(one, texts[j]) >= near_duplicates.SIMILAR:
                old, new = sorted((classes[i], classes[j]), reverse=True)
                classes = [new if x == old else x for x in classes]
    found = near_duplicates.classes_by_id(frame(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(classes))


def test_only_a_few_texts_of_a_group_that_is_nearly_similar_are_compared(spark):
    original = words(1, 150).split()
    rng, texts = random.Random(2), [" ".join(original)]
    for i in range(250):
        copy = original.copy()
        for place in rng.sample(range(150), rng.choice([1, 2, 5, 8])):
            copy[place] = f"edit{i}"
        texts.append(" ".join(copy))
    keyed = spark.createDataFrame([(x.encode(), x) for x in texts], "key binary, text string")
    rare = near_duplicates.rare_shingles(keyed).cache()
    central = near_duplicates.central_pairs(rare.withColumn("label", rare.key))
    links = near_duplicates.linked(central, keyed)
    labels = near_duplicates.components(links)
    left = near_duplicates.pairs_between(near_duplicates.with_labels(rare, labels))
    similar = {
        (a.encode(), b.encode())
        for i, a in enumerate(texts)
        for b in texts[:i]
        if near_duplicates.similarity(a, b) >= near_duplicates.SIMILAR
    }
    classes = {bytes(r.key): bytes(r.label) for r in labels.collect()}
    compared = {(bytes(r.a), bytes(r.b)) for r in left.collect()}
    missing = {
        pair for pair in similar if classes.get(pair[0], pair[0]) != classes.get(pair[1], pair[1])
    }
    assert {tuple(sorted(x)) for x in missing} <= compared
    assert central.count() + len(compared) < 5 * len(texts) < len(similar)
