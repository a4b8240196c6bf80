"""Language and quality models: accuracy on texts they have not seen, and defined results for odd ones."""

import random

from lineops.llm import language, quality
from tests.llm.rows import documents, odd_rows

# Made-up syllables stand for two languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra", "ne"], "bb": ["schu", "ber", "ung", "ein", "gel"]}


def sentence(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_language_of_unseen_and_odd_texts(spark):
    rng = random.Random(1)
    known = [(i, sentence(rng, lang), lang, "", 0) for i, lang in enumerate(["aa", "bb"] * 40)] + odd_rows()[:2]
    profiles = language.learn_profiles(documents(spark, [r for r in known if r[1]]))
    assert profiles.languages == ["aa", "bb"]
    unseen = [(1000 + i, sentence(rng, lang, 8), lang, "", 0) for i, lang in enumerate(["aa", "bb"] * 30)]
    got = {r.doc_id: r for r in language.identify(documents(spark, unseen + odd_rows(), clashing=True), profiles).collect()}
    assert all(got[r[0]].lang_pred == r[2] for r in unseen)
    for i, text, *_ in odd_rows():
        assert (got[i].lang_pred == "und") == (not any(map(str.isalpha, text or ""))) and 0 <= got[i].score <= 1
    assert language.learn_profiles(documents(spark, [])).predict("text") == ("und", 0.0)


def test_texts_of_large_alphabets_and_all_planes_stay(spark):
    rng = random.Random(3)
    # Made-up texts: frequent and rare letters of a large alphabet, and of one beyond the basic plane.
    many = lambda n: "".join(chr(0x4E00 + int(3000 * rng.random() ** 4)) for _ in range(n))
    high = lambda n: " ".join("".join(chr(0x10428 + rng.randrange(20)) for _ in range(4)) for _ in range(n // 5))
    write = {"aa": lambda n: sentence(rng, "aa", n // 5), "many": many, "high": high}
    known = documents(spark, [(i, write[lang](rng.randrange(500, 1500)), lang, "", 0) for i, lang in enumerate([*write] * 60)])
    new = [(1000 + i, write[lang](rng.randrange(100, 200)), lang, "", 0) for i, lang in enumerate([*write] * 40)]
    foreign = [(2000 + i, "".join(chr(0x0E01 + rng.randrange(40)) for _ in range(150)), None, "", 0) for i in range(20)]
    profiles = language.learn_profiles(known)
    assert all(profiles.predict(text)[0] == lang for _, text, lang, *_ in new)
    kept = language.keep_identified(documents(spark, new + foreign), profiles, language.learn_limits(known))
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in new]
    assert min(profiles.predict(text)[1] for _, text, lang, *_ in new if lang == "many") < 0.25


def test_quality_of_unseen_and_odd_texts(spark):
    rng = random.Random(2)

    def example(label):
        text = sentence(rng, "aa", 120)
        return text if label else text.upper().replace(" ", "!! ")

    docs = [(i, example(i % 2), "", "", 0) for i in range(200)] + [(900 + r[0], *r[1:]) for r in odd_rows()]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100)] + [(900, 1, 0), (7777, 0, 0)], "doc_id long, quality int, toxic int")
    table = documents(spark, docs, clashing=True)
    sample = quality.labelled_sample(table, labels)
    assert len(sample) == 100
    got = {r.doc_id: r.score for r in quality.quality_scores(table, quality.fit(sample)).collect()}
    assert len(got) == len(docs) and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] > 0.5) == (i % 2 == 1) for i in range(100, 200))
    assert quality.fit([]).score("a") == 0.5
