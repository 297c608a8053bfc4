"""The stages of the corpus pipeline over small documents.  All texts and credentials are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, score string, lang_pred string, copy string"
WORDS = {"aa": "kabel domi fengar luhul mibel".split(), "bb": "žluto křída ňouma šatra běžel".split()}


def words(seed: int, lang: str, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def test_every_stage_keeps_its_rows_and_columns(spark, tmp_path):
    texts = [(words(i, lang), lang) for i in range(12) for lang in WORDS]
    item = words(99, "aa", 30)
    texts += [(words(500, "aa"), "aa")] * 3 + [(f"{words(600, 'aa')} {item} {words(601, 'aa')}", "aa")]
    texts += [(f"{words(700, 'bb')} password = hunter2hunter2", "bb"), (None, "aa"), ("", None), ("12 34", None), (words(800, "bb"), None)]
    rows = [(i, t, lang, None if i % 5 == 0 else f"s{i % 2}", len(t or ""), "own", "own", "own", "own") for i, (t, lang) in enumerate(texts)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.columns == (docs.columns if name != "mix" else [*docs.drop("copy").columns, "copy"])
        found.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert all(r.spans == r.score == r.lang_pred == "own" for r in kept[name].values())
    every = set(range(len(texts)))
    assert every - set(kept["language"]) == {29, 30, 31}
    assert set(kept["language"]) - set(kept["near duplicates"]) == {25, 26}
    assert set(kept["near duplicates"]) - set(kept["benchmark"]) == {27}
    assert set(kept["secrets"]) == set(kept["benchmark"]) and kept["secrets"][28].text.endswith(" [SECRET]")
    assert kept["secrets"][28].n_chars == len(kept["secrets"][28].text)
    assert set(kept["mix"]) <= set(kept["secrets"])


def test_no_documents_give_an_empty_mix(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
