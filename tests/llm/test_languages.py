"""Page languages on held-out pages in three made-up languages."""

import random

from eventide.llm.languages import identified, language_profiles

LETTERS = {"aa": "abdegikl", "bb": "lmnoprst", "cc": "aeioustm"}


def text(lang, words, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(rng.randint(2, 8))) for _ in range(words))


def documents(spark, n=90):
    rows = [(i, text(lang, 80, i), lang, "own") for i in range(n // 3) for lang in LETTERS]
    return spark.createDataFrame([*rows, (-1, None, "aa", ""), (-2, "x", None, "")][: n + 2 if n else 0], "doc_id bigint, text string, lang string, host string")


def page(i, lang, words, host, declared):
    return i, f"https://{host}/p?{i}", f'<html lang="{declared}"><script>var a="{text("bb", 40, 0)}"</script><p>{text(lang, words, -i)}</p>', "own"


def test_evidence_is_combined(spark):
    langs = list(LETTERS)
    pages = [page(i, langs[i % 3], 40, f"{langs[i % 3]}{i % 7}.example.{langs[i % 3]}", "bb" if i % 10 == 0 else langs[i % 3]) for i in range(1, 400)]
    short = [page(i, langs[i % 3], 0, f"new.example.{langs[i % 3]}" if i % 2 else f"{langs[i % 3]}1.example.{langs[i % 3]}", langs[i % 3]) for i in range(1000, 1030)]
    odd = [(2000, None, None, None), (2001, "", "", ""), (2002, "not an address", "<html>", ""), pages[0]]
    frame = spark.createDataFrame([*pages, *short, *odd], "page_id bigint, url string, html string, lang string")
    found = identified(frame, language_profiles(documents(spark))).collect()
    assert len(found) == len(pages) + len(short) + len(odd)
    right = [r.lang == langs[r.page_id % 3] for r in found if r.page_id < 2000]
    assert sum(right) >= 0.99 * len(right) and all(0 < r.probability <= 1 for r in found)


def test_no_known_language_and_no_pages(spark):
    pages = spark.createDataFrame([page(1, "aa", 5, "h", "aa")], "page_id bigint, url string, html string, lang string")
    assert [r.lang for r in identified(pages, language_profiles(documents(spark, 0))).collect()] == [None]
    assert identified(pages.limit(0), language_profiles(documents(spark))).count() == 0
