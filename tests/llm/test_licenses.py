"""License scans against a plain-Python version of the phrases, and notices that are easily taken for one another."""

import re

import pytest

from tremorwatch.llm import licenses
from tremorwatch.session import shared_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FILLER = "water flows past the old mill and over the stones "


def _scan(spark, texts):
    shared_dir(spark)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    return {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}


def test_phrases_equal_plain_python(spark):
    texts = [None, "", "Under-The MIT  license", "Apache License, Version 2.0 " * 3, FILLER * 40 + "CC BY-NC under the mit license" + FILLER * 30, "cc by nc cc by nc", "É under the mit licenseé", "under the mit"]
    got = _scan(spark, texts)
    for i, text in enumerate(texts):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hits = [(at, t.label) for t in licenses.PHRASES for at in range(len(words)) if words[at : at + len(t.text.split())] == t.text.split()]
        want = (len(words), len(hits), min(hits)[0] if hits else None, max(hits)[0] if hits else None, ",".join(sorted({label for _, label in hits})))
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == want, text


@pytest.mark.parametrize("before", ("", FILLER * 12, FILLER * 13))
def test_related_notices_are_told_apart(spark, before):
    cases = {
        "This work is licensed under a Creative Commons Attribution License.": "cc-by",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-ShareAlike License.": "",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": "lgpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation": "gpl",
        "A licensed guide led us under the bridge; creative people share commons. " + FILLER + "The attribution is noncommercial, and so is the license of a boat.": "",
        "You may not use these files except in compliance with the License. You may get a copy of the License at": "apache-2",
    }
    got = _scan(spark, [before + text + " " + FILLER * 3 for text in cases])
    assert [got[i].labels for i in range(len(cases))] == list(cases.values())


def test_texts_are_cut_into_words_once(spark, monkeypatch):
    """Splitting every text is nearly the whole work of a scan."""
    cut = []
    words = licenses._words
    monkeypatch.setattr(licenses, "_words", lambda text: cut.append(text) or words(text))
    got = _scan(spark, [FILLER * 40 + "under the MIT license " + FILLER * 30, FILLER])
    assert cut == ["text"] and (got[0].labels, got[0].first_word, got[1].labels) == ("mit", 400, "")
