"""Language identification on held-out documents, odd texts, and sizes compared one by one."""

from tablescope.llm import jobs, languages

from .helpers import LONG, ODD_TEXTS, documents, stored

# Made-up sentences in three languages.
TEXTS = {"en": "the weather in the harbour was fine and the ships were leaving", "de": "das Wetter im Hafen war schön und die Schiffe fuhren hinaus",
         "fr": "le temps dans le port était beau et les bateaux partaient"}


def test_held_out_documents(spark, sf_mid):
    lang = {r.doc_id: r.lang for r in stored(spark, sf_mid)}
    held_out = [r for r in jobs.languages(spark, sf_mid).collect() if r.held_out and lang[r.doc_id] and r.lang_pred != "und"]
    assert sum(lang[r.doc_id] == r.lang_pred for r in held_out) > 0.95 * len(held_out) > 30


def test_smallest_size_wins(spark):
    docs = spark.createDataFrame([(i, t, lang) for lang, t in TEXTS.items() for i in range(3)] + [(9, None, "en"), (9, "x", None)], "doc_id long, text string, lang string")
    model = languages.fit_languages(docs)
    assert sorted(model) == sorted(TEXTS)
    rows = ODD_TEXTS + [(30, TEXTS["de"]), (31, TEXTS["de"].upper()), (32, "123 !!"), (33, LONG)]
    got = languages.predict(documents(spark, rows, lang_pred="clash", found="clash"), model)
    assert got.columns == ["doc_id", "text", "lang_pred", "score", "narrow"]
    compressors = {lang: languages._compressor(d) for lang, d in model.items()}
    for r in got.collect():
        if not any(map(str.isalpha, r.text or "")):
            assert (r.lang_pred, r.score) == ("und", 0.0)
            continue
        data = languages.letters(r.text)
        size = {lang: sum(len(c.compress(data[i:i + languages.PIECE_BYTES])) for i in range(0, len(data), languages.PIECE_BYTES)) for lang, c in compressors.items()}
        assert r.lang_pred == min(size, key=lambda lang: (size[lang], lang))
    assert {r.lang_pred for r in got.where("doc_id in (30, 31)").collect()} == {"de"}


def test_without_rows_or_languages(spark):
    assert languages.fit_languages(documents(spark, [], lang="")) == {}
    assert [r.lang_pred for r in languages.predict(documents(spark, [(1, "some words")]), {}).collect()] == ["und"]
    assert languages.predict(documents(spark, []), {"en": b"the"}).count() == 0
