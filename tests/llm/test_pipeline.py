"""Every stage from raw documents to sequences, with odd rows. All texts are made up for these tests."""

import hashlib
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, place = random.Random(2), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(80) for _ in range(40)]
    passage = prose(60)
    texts += [texts[0], texts[1].replace(" ", "\n", 3), f"{prose(40)} {passage} {prose(40)}", f"{prose(40)} {passage} {prose(40)}"]
    key = hashlib.sha1(b"made up").hexdigest()
    texts += [f'{prose(30)} api_key = "{key}" {prose(30)}', None, "", "too few words", "a b c d e " * 40]
    rows = [(i, t, "en", "made", len(t or ""), "x") for i, t in enumerate(texts)] + [(None, prose(50), None, None, None, None)]
    rows.append(rows[5])
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, rest string").write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(i, int(i < 45)) for i in range(49)], "doc_id long, quality int").write.parquet(f"{place}/labels.parquet")
    return place


def test_each_stage_keeps_clean_documents_and_its_decisions_take_effect(spark, folder):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        seen[name] = docs.collect()
        docs = spark.createDataFrame(seen[name], docs.schema)
        assert name == "packing" or docs.columns == columns
    ids = {name: sorted(r.doc_id for r in rows if r.doc_id is not None) for name, rows in seen.items()}
    assert ids["quality rules"] == sorted([*range(45), 5]) and len(seen["quality rules"]) == 47
    assert ids["near duplicates"] == sorted([*(set(range(45)) - {40, 41}), 5])  # a row delivered twice stays twice
    lengths = {r.doc_id: len(r.text) for r in seen["repeated passages"]}
    before = {r.doc_id: len(r.text) for r in seen["near duplicates"]}
    assert before[43] - lengths[43] > 200 and all(lengths[i] == before[i] for i in range(40))
    cleaned = next(r for r in seen["secrets"] if r.doc_id == 44)
    assert '"[secret]"' in cleaned.text and cleaned.n_chars == len(cleaned.text)
    assert set(ids["packing"]) == set(ids["secrets"])


def test_stages_take_empty_tables_and_shuffle_no_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
    for name, stage in corpus_pipeline.STAGES[:3]:
        assert "Exchange" not in stage(spark, docs, folder)._jdf.queryExecution().executedPlan().toString()
