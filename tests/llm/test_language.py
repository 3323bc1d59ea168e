import random

from pyspark.sql import functions as F

from starmart.llm.language import identify, keep_known_languages, page_evidence, page_languages, train_profiles

#: Made-up syllables for two invented languages.
SYLLABLES = {"aa": ["ba", "lo", "mi", "ne", "su"], "bb": ["krz", "ght", "schp", "ürt", "vlk"]}


def _text(language: str, seed: int, size: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(size))


def _corpus(spark):
    rows = [(i, _text(x, i), x, f"{x}.example") for x in SYLLABLES for i in range(30)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")


def test_texts_outweigh_and_other_evidence_decides_where_they_say_nothing(spark):
    profiles = train_profiles(_corpus(spark))
    assert profiles.languages == ["aa", "bb", "und"]
    rows = [(i, _text(x, 100 + i), x, x, f"{x}.example", f"{x}.example") for x in SYLLABLES for i in range(20)]
    rows += [
        (100, _text("aa", 1), "bb-BB", "bb", "bb.example", "bb.example"),
        (101, None, "bb", None, None, None),
        (102, "", None, None, "aa.example", "aa.example"),
        (103, "4711 ... 0815", None, "bb", None, None),
        (104, "qjx zwqj xxq jwz zjqx wqx jjq xzw qzj wjx zqq xjw " * 3, None, None, None, None),
    ]
    evidence = spark.createDataFrame(rows, "doc_id bigint, text string, declared string, suffix string, host string, domain string")
    found = {r.doc_id: r for r in identify(evidence, profiles).where("doc_id >= 100").collect()}
    assert [found[i].language for i in range(100, 105)] == ["aa", "bb", "aa", "bb", "und"]
    assert [found[i].text_language for i in range(100, 105)] == ["aa", None, None, None, "und"]
    assert all(0 < r.probability <= 1 for r in found.values())


def test_only_texts_in_no_known_language_go(spark):
    extra = [(200, None, "aa", "x"), (201, _text("bb", 7, 5), None, None), (202, "qjxz wqzj xjqw " * 30, None, None), (203, "12 345 " * 9, None, None)]
    docs = _corpus(spark).where("lang = 'aa' OR doc_id < 30").unionByName(
        spark.createDataFrame(extra, "doc_id bigint, text string, lang string, source string")
    )
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {200, 202, 203}


def test_evidence_of_pages(spark):
    html = '<!DOCTYPE html><HTML class="x" lang="de-AT"><head><style>p{}</style><script>var t="</p>";</script></head><p>Gr&uuml;n <b>ist</b><!-- no -->'
    pages = spark.createDataFrame([(1, "https://www.a.Example.org/x?y", html), (2, "not a url", None)], "page_id bigint, url string, html string")
    one, two = page_evidence(pages).orderBy("doc_id").collect()
    assert one.text.split() == ["Gr", "n", "ist"]
    assert (one.declared, one.suffix, one.host, one.domain) == ("de-AT", "org", "www.a.example.org", "example.org")
    assert (two.text, two.host) == (None, None)


def test_no_documents(spark):
    docs = _corpus(spark).limit(0)
    assert train_profiles(docs).languages == ["und"]
    assert keep_known_languages(docs).count() == 0


#: Sentences made up for these tests, in languages that the corpus above lacks.
SENTENCES = {
    "el": "Ο καιρός σήμερα είναι καλός και τα παιδιά παίζουν στην αυλή του σχολείου μέχρι το μεσημέρι.",
    "ru": "Сегодня хорошая погода, и дети играют во дворе школы до самого обеда, а потом идут домой.",
    "fi": "Sää on tänään hyvä ja lapset leikkivät koulun pihalla puoleenpäivään asti ja menevät sitten kotiin.",
    "pl": "Pogoda jest dzisiaj dobra, a dzieci bawią się na podwórku szkolnym do południa i potem idą do domu.",
}


def test_rare_and_undeclared_languages_stay(spark):
    schema = "doc_id bigint, text string, lang string, source string"
    rare = [(300 + i, t, x if declared else None, None) for declared in (0, 1) for i, (x, t) in enumerate(SENTENCES.items(), 10 * declared)]
    rare.append((400, _text("aa", 400), "cc", None))
    docs = _corpus(spark).unionByName(spark.createDataFrame(rare, schema))
    assert keep_known_languages(docs).count() == docs.count()
    # The second invented language has hardly any vowels, so only its declared texts show that it is one.
    undeclared = docs.where("lang IS NULL OR lang <> 'bb'").withColumn("lang", F.lit(None).cast("string"))
    for few in (docs.where("doc_id < 4"), undeclared):
        assert keep_known_languages(few).count() == few.count()


def test_pages_in_a_language_of_their_own(spark, scratch_dir):
    _corpus(spark).write.parquet(f"{scratch_dir}/documents.parquet")
    html = [f'<html lang="{x}"><p>{t}</p></html>' for x, t in SENTENCES.items()]
    html += [f'<html lang="cc"><p>{_text("aa", 500)}</p></html>']
    rows = [(i, f"https://{i}.example/", x) for i, x in enumerate(html)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    found = page_languages(spark, scratch_dir).orderBy("page_id").collect()
    assert [r.language for r in found] == [*SENTENCES, "aa"]
