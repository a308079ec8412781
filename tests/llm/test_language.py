"""Letters of all scripts, and rare languages, on texts made up for these tests."""

from tremorwatch.llm import language
from tremorwatch.session import shared_dir


def test_letters_and_marks(spark):
    assert language.words_of("हिन्दी में x² ½ é ét") == ["हिन्दी", "में", "x", "é", "ét"]
    assert language.words_of("² ½ 12 ́ _ !") == language.words_of(None) == []


def test_rare_language_is_learned_beside_a_common_one(spark):
    shared_dir(spark)
    rows = [(i, "the house and the garden", "en", 1) for i in range(400)] + [(1000 + i, "हिन्दी में घर", "hi", 1) for i in range(3)] + [(2000, "no label", None, 1)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, lang string, turn int")
    model = language.train(docs, sample=5)
    asked = spark.createDataFrame([(1, "घर में"), (2, "the garden"), (3, "½ ²"), (4, "x" * 100_000 + " garden")], "doc_id long, text string")
    assert model.languages == ("en", "hi")
    assert {r.doc_id: r.lang_pred for r in language.identify(asked, model).collect()} == {1: "hi", 2: "en", 3: "und", 4: "en"}
