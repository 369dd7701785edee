"""The native operators against plain Python versions."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.llm.mixing import mix, shared_out, source_targets, words_taken
from eventide.llm.quality import CUTOFFS, base_failed, binomial_tail, judged, measured, safe_cutoffs
from tests.llm.texts import frame, odd_texts, sentences

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fair_targets(sizes: dict, most: int = 3) -> dict:
    """Share by weight, cap, and share the excess again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in full else share[s] for s in order}
        full |= above


@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, sentences(i, 5 + i % 90), "s1") for i in range(300)] + [(1000 + i, t, None) for i, t in enumerate(odd_texts())]
    rows += [(2000 + i, "two words", "tiny") for i in range(5)] + [(3000, None, "nothing"), (None, "no id at all", "s2"), (7, "again here", "s2"), (7, "again here", "s2")]
    rows += [(4000 + i, sentences(i, 300), "s3") for i in range(20)]
    return frame(spark, rows)


@pytest.mark.parametrize("block", [7, 64, 4096])
def test_sources_meet_their_targets(sources, block):
    found = words_taken(sources, block).collect()
    docs = {r.doc_id: r for r in sources.collect()}
    sizes = defaultdict(int)
    for r in sources.collect():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    targets, taken = fair_targets(sizes), Counter()
    assert len(found) == sources.count()
    for r in found:
        source = docs[r.doc_id].source if r.doc_id != 7 else ("s2" if r["size"] == 2 else "s1")
        assert r["size"] == len(WORD.findall((docs[r.doc_id].text if r.doc_id != 7 else None) or "")) or r.doc_id in (7,) or docs[r.doc_id].text is None
        assert r.taken <= 3 * r["size"] and r.source_size == sizes[source] and r.target == pytest.approx(targets[source])
        taken[source] += r.taken
    assert {s: taken[s] for s in targets} == {s: pytest.approx(t, abs=1) for s, t in targets.items()}
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, words_taken(sources.repartition(5), block).collect()), key=str)


def test_documents_of_the_mix_are_whole(sources):
    rows, used = sources.collect(), shared_out(sources).collect()
    assert sum(r not in rows for r in used) == 0
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in rows:
        words = len(WORD.findall(r.text or ""))
        sizes[r.source] += words
        longest[r.source] = max(longest[r.source], words)
    for r in used:
        taken[r.source] += len(WORD.findall(r.text))
    assert all(target - 1 <= taken[s] <= target + longest[s] for s, target in fair_targets(sizes).items())


def test_every_stretch_of_the_mix_has_the_shares(spark):
    sized = spark.range(4000).selectExpr("id doc_id", "concat('s', id % 3) source", "10L size", "xxhash64(id) shuffle")
    targets = source_targets(sized)
    slots = mix(sized, targets, 10).select("slot", "source").distinct().orderBy("slot").collect()
    share = {r.source: r.target / 40_000 for r in targets.collect()}
    for at in range(0, 3900, 100):
        window = Counter(r.source for r in slots[at : at + 100])
        assert all(abs(window[s] - 100 * p) <= 4 for s, p in share.items())


def test_documents_come_in_the_order_of_the_mix(spark):
    """Sources of equal size but other weights, so one is used more than once."""
    docs = frame(spark, [(i, sentences(i, 40), f"s{i % 3}") for i in range(1500)])
    used = shared_out(docs, 40).coalesce(1).collect()
    assert all(a.doc_id != b.doc_id for a, b in zip(used, used[1:])) and max(Counter(r.doc_id for r in used).values()) == 2
    for at in range(0, len(used) - 100, 100):
        window = Counter(r.source for r in used[at : at + 100])
        assert all(abs(window[s] - 100 * p) <= 8 for s, p in {"s0": 1 / 6, "s1": 1 / 3, "s2": 1 / 2}.items())


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(spark):
    texts = [*odd_texts(), "a b c a b c", "x x x x", "x x x", "a\n b\na\n\n \na", "#1 *$ %&|<>", "A b c d A b c e " * 30, sentences(5, 500, 6), sentences(6, 3000, 20)]
    docs = frame(spark, [(i, t) for i, t in enumerate(texts)])
    for r in measured(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(texts[r.doc_id])


def test_binomial_tail_is_exact(spark):
    cases = [(n, k) for n in (1, 5, 60, 999, 20_000) for k in (0, 1, 3, 20, 150) if k <= n]
    for share in (0.0025, 0.02):
        rows = spark.createDataFrame(cases, "n bigint, k bigint").withColumn("p", binomial_tail(F.col("n"), F.col("k"), share)).collect()
        for r in rows:
            exact = math.fsum(math.exp(math.lgamma(r.n + 1) - math.lgamma(j + 1) - math.lgamma(r.n - j + 1) + j * math.log(share) + (r.n - j) * math.log1p(-share)) for j in range(r.k + 1))
            assert r.p == (pytest.approx(exact, rel=1e-7) if r.p < 1 else 1.0) and (r.p < 1 or exact > 0.1)


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    """Languages with many labels get cutoffs; one with few labels gets none."""
    symbols = lambda i: 0.6 if i % 10 == 0 else (0.03 if i % 500 == 1 else 0.0)  # junk, a few odd good ones, plain text
    rows = [(i, "aa" if i < 20_000 else "bb" if i < 20_050 else None, 100, 1000, int(1000 * symbols(i)), 10, 0, 0, 20) for i in range(20_100)]
    names = "doc_id bigint, stratum string, n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint, n_capitals bigint"
    measures = spark.createDataFrame(rows, names)
    labels = spark.range(20_100).selectExpr("id doc_id", "if(id % 10 = 0, 0, if(id % 7 = 0, null, 1)) quality")
    cutoffs = safe_cutoffs(measures, labels)
    found = {(r.stratum, r.rule): r.cutoff for r in cutoffs.collect()}
    assert found[("aa", "symbols")] == 0.05 and {s for s, _ in found} == {"aa"} and min(found.values()) >= CUTOFFS[0]
    kept = judged(measures, cutoffs).groupBy("stratum").agg(F.sum(F.col("kept").cast("int"))).collect()
    assert dict(map(tuple, kept)) == {"aa": 18_000, "bb": 50, None: 50}


def test_a_few_hundred_labels_give_cutoffs(spark):
    """Four languages with 310 to 2,000 good documents, some with repeated lines; one with 100, too few for a guarantee."""
    sizes, rows = {"aa": 2000, "bb": 500, "cc": 480, "dd": 310, "ee": 100}, []
    for stratum, n in sizes.items():
        for i in range(n + 40):  # the last 40 are junk
            rows.append((len(rows), stratum, 100, 1000, 0 if i < n else 60 + 10 * (i - n), 10, 2 if i % 20 == 0 else 0, 0, 20, int(i < n)))
    names = "doc_id bigint, stratum string, n_words bigint, word_chars bigint, n_symbols bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint, n_capitals bigint, quality int"
    docs = spark.createDataFrame(rows, names)
    found = judged(docs, safe_cutoffs(docs, docs.select("doc_id", "quality"))).where("kept").groupBy("stratum", "quality").count().collect()
    assert {(r.stratum, r.quality): r["count"] for r in found} == {(s, 1): n for s, n in sizes.items()} | {("ee", 0): 40}


def test_empty_tables(spark):
    none = frame(spark, [])
    assert words_taken(none).count() == 0
    measures = measured(none)
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert judged(measures, safe_cutoffs(measures, labels)).where(base_failed()).count() == 0
