"""Texts in no known language are told from clean ones, whatever their length."""

from __future__ import annotations

import random

from wager_risk.llm import language

WORDS = {
    "en": "the house water and with from people which their there would about other write could first after these under think",
    "de": "das haus wasser und mit von leute welche ihre dort würde über andere schreiben könnte erste nach diese unter denken",
}
UNKNOWN = "talo vesi kanssa ihmiset joka heidän siellä olisi noin muut kirjoittaa voisi ensimmäinen jälkeen nämä alla ajatella"


def test_only_known_languages_stay(spark):
    rnd = random.Random(3)
    text = lambda words, n: " ".join(rnd.choices(words.split(), k=n))
    clean = [(text(WORDS[k], rnd.choice((3, 20, 400))), k) for k in WORDS for _ in range(150)]
    # made up for the test: a key and a number inside clean text
    clean += [(text(WORDS["en"], 12) + " 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b 4111111111111111", None)]
    letters = "abcdefghijklmnopqrstuvwxyz "
    strange = [text(UNKNOWN, n) for n in (20, 400)] + ["".join(rnd.choices(letters, k=n)) for n in (150, 3000)]
    strange += ["все люди рождаются свободными и равными " * 5, "".join(rnd.choices("0123456789abcdef", k=900))]
    rows = [(i, *r) for i, r in enumerate([*clean, *((t, None) for t in strange)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.keep_identified(docs, language.train_with_limits(docs))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(clean)))
