"""Languages against plain sets of n-grams; the languages and texts are made up."""

from __future__ import annotations

import random

from ballotline.llm import langid


def _grams(text: str) -> set[str]:
    letters = " ".join("".join(c if c.isalpha() else " " for c in f"|{text.lower()}|").split())
    return {f" {letters} "[i : i + n] for n in (3, 4) for i in range(len(letters) + 3 - n)}


def test_languages_equal_sets_of_ngrams(spark):
    draw = random.Random(8)
    words = {lang: ["".join(draw.choices(letters, k=5)) for _ in range(30)] for lang, letters in
             {"aa": "abcdefgh", "bb": "efghijkl", "cc": "éàüabcde"}.items()}
    rows = [(i, " ".join(draw.choices(words[lang], k=12)), lang) for i in range(90) for lang in [("aa", "bb", "cc")[i % 3]]]
    rows.append((90, "zorv quixt wompy zorv", "once"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    known = {}
    for lang in ("aa", "bb", "cc", "once"):
        sets = [_grams(text) for _, text, name in rows if name == lang]
        known[lang] = {g for g in set().union(*sets) if sum(g in s for s in sets) >= min(2, len(sets))}
    mixed = [(i, " ".join(draw.choices(words["aa"], k=9) + draw.choices(words[("bb", "cc")[i % 2]], k=3))) for i in range(40)]
    mixed.append((40, "quixt, wompy!"))
    expected = {i: max(sorted(known), key=lambda lang: len(_grams(text) & known[lang])) for i, text in mixed}
    found = langid.identify(spark.createDataFrame(mixed, "doc_id bigint, text string"), *langid.learn(docs)).collect()
    assert {r.doc_id: r.lang for r in found} == expected
    assert expected[40] == "once"
