"""The stages of the corpus pipeline on small made-up documents."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.texts import frame, odd_texts, sentences


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    passage = sentences(77, 120)
    rows = [(i, sentences(i, 40 + i % 60) + (" you nitwit " if i % 7 == 0 else ""), f"s{i % 4}") for i in range(300)]
    rows += [(300 + i, rows[1][1], "s1") for i in range(5)] + [(400 + i, sentences(9000 + i, 30) + passage, "s2") for i in range(4)]
    rows += [(500 + i, t, None) for i, t in enumerate(odd_texts())] + [(None, "without an id", "s1"), (None, "without an id", "s1"), (2, rows[2][1], "s2")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    frame(spark, rows).write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder, passage


def test_each_stage_does_its_work(spark, corpus):
    folder, passage = corpus
    docs, by_name = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder)
        docs.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns
        by_name[name] = docs.collect()
    ids = {name: Counter(r.doc_id for r in rows) for name, rows in by_name.items()}
    assert not any(i % 7 == 0 and i < 300 for i in ids["toxicity"] if i is not None)
    assert sum(i is not None and i < 300 for i in ids["toxicity"]) == 257
    assert ids["near_duplicates"][1] == 1 and not any(ids["near_duplicates"][300 + i] for i in range(5))
    assert max(ids["near_duplicates"].values()) == 1 and ids["near_duplicates"][2] == 1
    left = {r.doc_id: r.text for r in by_name["repeated_passages"]}
    assert all(passage not in left[400 + i] and left[400 + i].startswith(sentences(9000 + i, 30)[:-1]) for i in range(4))
    assert {r.doc_id for r in by_name["source_mix"]} <= left.keys() and max(ids["source_mix"].values()) <= 3


def test_missing_and_repeated_ids_lose_no_texts(spark, corpus):
    texts = [sentences(700 + i, 60) for i in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (8, texts[2]), (8, texts[3]), (8, texts[3]), (None, texts[4]), (9, texts[4]), (7, texts[5]), (8, texts[5])]
    kept = corpus_pipeline.without_near_copies(spark, frame(spark, rows), corpus[0]).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter(zip([None, None, 8, 8, 9, 7], texts, strict=True))


def test_run_gives_full_sequences(spark, corpus):
    sequences = corpus_pipeline.run(spark, corpus[0]).collect()
    assert len(sequences) > 5 and sorted(s.n_tokens for s in sequences)[1:] == [1024] * (len(sequences) - 1)


def test_stages_take_an_empty_table(spark, corpus):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, []), corpus[0]).count() == 0
