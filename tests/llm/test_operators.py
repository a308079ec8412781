"""Corpus operators against brute-force versions, on small rows made up for these tests."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tremorwatch.llm import language, licenses, mixing, neighbours, ngrams, packing, quality, secrets, simhash, sketches
from tremorwatch.session import shared_dir

LONG = "alpha beta gamma delta " * 900
# Made-up rows: null and empty texts, a null id, a repeated row, a long text, and columns that clash with results.
ROWS = [
    (1, "Released Under the MIT License. " + LONG, "a", 5.0, 1), (2, None, "a", 5.0, 1), (3, "", None, 5.0, 1),
    (4, "one two three four five six", "b", 5.0, 1), (4, "one two three four five six", "b", 5.0, 1),
    (None, "ONE two three four five six", "b", 5.0, 1), (7, "under the mit license cc by nc cc-by-nc", "c", 5.0, 1),
    (8, 'password = "hunter2hunter2" and token: short', "c", 5.0, 1), (9, LONG, "b", 5.0, 1), (10, "été été", None, 5.0, 1),
]
COLUMNS = "doc_id long, text string, source string, score double, key int"


@pytest.fixture(scope="module")
def docs(spark):
    shared_dir(spark)
    return spark.createDataFrame(ROWS, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_licenses_count_phrases(docs):
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert (found[1]["n_base"], found[1]["first_word"], found[1]["base_labels"]) == (1, 1, "mit")
    assert (found[7]["n_base"], found[7]["first_word"], found[7]["last_word"], found[7]["base_labels"]) == (3, 0, 7, "cc-by-nc,mit")
    assert (found[2]["n_words"], found[2]["n_base"], found[2]["first_word"], found[2]["labels"]) == (0, 0, None, "")


def test_licenses_find_changed_notice_across_blocks(spark):
    notice = licenses.NOTICES[0].text.replace("obtaining", "getting")
    rows = [(n, "filler " * n + notice, None, None, None) for n in (0, 100, 127, 128, 300)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r["labels"] for r in found} == {"mit"} and all(0.8 <= r["score"] < 1 for r in found)


def test_secrets_keep_short_values_out_and_tell_samples_apart(spark, docs):
    found = {r["doc_id"]: r for r in secrets.scan_secrets(docs).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[8]["found"]] == [("assign", 0, 26)]
    assert found[2]["found"] == []
    rows = [(i, "été api_key=SAMPLESAMPLE" + " secret=onlyhere1234" * (i == 0), f"s{i}", None, None) for i in range(4)]
    made = spark.createDataFrame(rows, COLUMNS)
    counts = {r["doc_id"]: (r["n_live"], r["n_copied"]) for r in secrets.scan_secrets(made).collect()}
    assert counts == {0: (1, 1), 1: (0, 1), 2: (0, 1), 3: (0, 1)}
    texts = {r["doc_id"]: r["text"] for r in secrets.mask_live_secrets(made).collect()}
    assert texts[0] == "été api_key=SAMPLESAMPLE secret=<secret>" and texts[1] == rows[1][1]


def test_near_duplicates_equal_brute_force(spark, docs):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(list("abcdefghij"), 120)) for _ in range(6)]
    rows = [(i, re.sub("a", "k", base[i % 6], count=i // 6), None, None, None) for i in range(60)]
    made = spark.createDataFrame(rows, COLUMNS)
    marks = {i: simhash.fingerprint(text.encode(), 3) for i, text, *_ in rows}
    group = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            group[a] = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2)
    assert {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(made).collect()} == group
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect())[:2] == [1, 2]


def test_mix_meets_targets(docs):
    mixed = mixing.mix(docs, weights=(1, 1), max_epochs=3).toPandas()
    sums = mixed.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(sums.target.sum() - sums["size"].sum()) < 1e-6
    assert (sums.target <= 3 * sums["size"] + 1e-9).all() and (abs(sums.taken - sums.target) <= 2).all()
    assert (mixed.taken <= 3 * mixed["size"]).all()
    text = mixing.mixed_documents(docs, weights=(1, 1), max_epochs=3)
    words = text.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert text.columns == docs.columns and words == mixed.taken.sum()


def test_sketches_of_edited_texts(docs):
    got = sketches.compare_edited(sketches.with_next_text(docs)).toPandas()
    assert len(got) == len(ROWS)
    by_id = got.set_index("doc_id")
    assert by_id.n_chars[9.0] == len(LONG) and by_id.near_edited[9.0] == 1.0
    assert by_id.fingerprint[2.0] == by_id.fingerprint[3.0] == "" and by_id.near_next[3.0] == 1.0
    a, b = "x y z " * 40 + "first", "x y z " * 40 + "first"
    assert sketches.encode(sketches.sketch(a)) == sketches.encode(sketches.sketch(b))


def test_packing_round_trip(docs):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.token_pieces(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), folder, length=64, with_ids=True).checkpoint()
    placed = packing.pack(pieces, capacity=64).toPandas().sort_values(["doc_id", "piece"])
    encoding = packing.load_encoding(folder)
    for doc_id, text, *_ in ROWS:
        if doc_id:
            ids = np.frombuffer(b"".join(bytes(x) for x in placed[placed.doc_id == doc_id].ids), "<u4")
            assert ids[-1] == 2 and encoding.decode(list(ids[:-1])) == (text or "")
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all() and sequence.length.sum() <= 64


def test_packed_corpus_holds_every_token(spark, docs):
    packed = corpus_pipeline.pack_sequences(spark, docs.where("doc_id in (7, 10)"), "").toPandas()
    encoding = packing.load_encoding(os.environ["TOKENIZER_DIR"])
    texts = {row.doc_id: encoding.decode(list(np.frombuffer(row.ids, "<u4")[:-1])) for row in packed.itertuples()}
    assert texts == {row[0]: row[1] for row in ROWS if row[0] in (7, 10)}


def test_plans_use_every_piece_and_stay_near_the_bound():
    lengths = np.random.default_rng(5).integers(1, 65, 20_000)
    histogram = np.bincount(lengths, minlength=65)
    plan = packing.plan_sequences(histogram, rounds=50)
    assert (sum(times * pattern for times, pattern in plan) == histogram).all()
    assert sum(times for times, _ in plan) <= 1.01 * lengths.sum() / 64 + 1


def test_plans_leave_free_room_where_that_saves_sequences():
    histogram = np.zeros(1025, np.int64)
    histogram[[600, 256]] = 12_000
    plan = packing.plan_sequences(histogram)
    assert (sum(times * pattern for times, pattern in plan) == histogram).all()
    assert sum(times for times, _ in plan) == 12_000
    histogram = np.zeros(1025, np.int64)
    histogram[[500, 300, 200]] = 6_000, 6_000, 12_000
    assert sum(times for times, _ in packing.plan_sequences(histogram)) <= 7_201


def test_bigram_probabilities_sum_to_one(spark, docs):
    made = spark.createDataFrame([("a b a b c",), ("b a",), (None,), ("A c c",)], "text string")
    scorer = ngrams.Scorer(ngrams.train(made))
    words = np.array([ngrams.xxh64_intdigest(w) for w in (b"a", b"b", b"c", b"\n", b"unseen")], np.uint64)
    for before in (*words, np.uint64(ngrams.BEGIN)):
        assert scorer.probabilities(np.full(5, before), words).sum() == pytest.approx(1)
    scores = ngrams.score(docs, ngrams.train(docs)).toPandas()
    assert len(scores) == len(ROWS) and (scores.score < 0).all() and scores.n_tokens.min() == 1


def test_languages_by_words_and_grams(spark, docs):
    rows = [(i, "the house and the garden" if i % 2 else "das haus und der garten", "en" if i % 2 else "de") for i in range(20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "gardens"), (2, "hausgarten"), (3, None), (4, "12 !"), (5, "THE")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify(asked, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en"}


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((400, 16)).astype("float32")
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [1.0, 2.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 20).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for own, found in got.groupby("query_id"):
        order = [i for i in np.lexsort((np.arange(400), -exact[own].round(9))) if i != own][:20]
        hits += len(set(order) & set(found.vec_id))
    assert len(got) == 400 and hits >= 0.99 * 400


def test_quality_rules_learn_and_keep_columns(spark, docs):
    rows = [(i, "plain words in a quiet row of text." if i % 3 else "### $$$ junk %% ### $$$", None, None, None) for i in range(300)]
    made = spark.createDataFrame(rows, COLUMNS)
    labels = made.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality.train_rules(made, labels)
    assert all(r["predicted"] == int(r["doc_id"] % 3 != 0) for r in quality.score_quality(made, model).collect())
    assert quality.keep_good(made, model).columns == made.columns
    assert quality.score_quality(docs, model).count() == len(ROWS)


def test_empty_tables(empty, spark):
    for result in (licenses.scan_licenses(empty), secrets.scan_secrets(empty), simhash.near_duplicates(empty), mixing.mix(empty),
                   sketches.compare_edited(sketches.with_next_text(empty)), ngrams.score(empty, ngrams.train(empty)),
                   packing.pack(packing.token_pieces(empty, os.environ["TOKENIZER_DIR"]))):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).count() == 0
    texts = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.identify(texts, language.train(texts)).count() == 0
    model = quality.train_rules(empty, spark.createDataFrame([], "doc_id long, quality int"))
    assert quality.score_quality(empty, model).count() == 0
