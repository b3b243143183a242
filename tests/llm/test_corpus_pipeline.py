import random
from pathlib import Path

import pytest

import corpus_pipeline
from tidemark.session import shared_folder
from tidemark.llm.worktables import written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up words for two languages.
WORDS = {lang: [a + b + c for a in first for b in "aeiou" for c in last] for lang, first, last in (("aa", "bdgklm", ["th", "ck", "ng"]), ("bb", "prstvz", ["sz", "ij", "un"]))}


def prose(pick, lang, n):
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(WORDS[lang]) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t) if t is not None else None) for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    pick = random.Random(1)
    spark.createDataFrame([(1, prose(pick, "aa", 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def texts(df):
    return sorted((str(r["doc_id"]), r["text"]) for r in df.collect())


def test_language_stage_drops_what_is_in_no_language(spark, tables_dir):
    pick = random.Random(2)
    rows = [(i, prose(pick, lang, 50), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    odd = [(200, None, "aa"), (201, "", None), (202, "12 34 !", None), (203, prose(pick, "bb", 30_000), None), (204, prose(pick, "aa", 50), None)]
    docs = table(spark, rows + odd)
    kept = corpus_pipeline.keep_known_languages(spark, docs, tables_dir)
    assert kept.columns == docs.columns
    found = {r["doc_id"]: r["lang"] for r in kept.collect()}
    assert found == {i: lang for i, _, lang in rows} | {203: "bb", 204: "aa"}


def test_near_duplicate_stage_keeps_one_of_each_group(spark, tables_dir):
    pick = random.Random(3)
    base, other = prose(pick, "aa", 100), prose(pick, "bb", 100)
    rows = [(5, base, "aa"), (5, base, "aa"), (7, base + " more", "aa"), (8, other, "bb"), (9, None, None), (9, None, None), (None, "no id here", None), (None, "no id here", None), (10, "", None)]
    docs = table(spark, rows)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tables_dir)
    assert kept.columns == docs.columns
    assert sorted(map(str, texts(kept))) == sorted(map(str, [("5", base), ("8", other), ("9", None), ("None", "no id here"), ("10", "")]))


def test_leak_stage_drops_only_leaking_documents(spark, tables_dir):
    item = prose(random.Random(1), "aa", 40)
    pick = random.Random(4)
    rows = [(1, f"{prose(pick, 'bb', 30)} {item} {prose(pick, 'bb', 30)}", "bb")] + [(i, prose(pick, "bb", 80), "bb") for i in range(2, 20)] + [(30, None, None), (None, "no id", None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, table(spark, rows), tables_dir)
    assert {r["doc_id"] for r in kept.collect()} == {*range(2, 20), 30, None}


def test_only_the_results_of_stages_stay_on_disk(spark, tmp_path, monkeypatch):
    table(spark, [(1, "one", "aa"), (2, "two", "aa")]).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, lambda spark, docs, _: written(written(docs, "step"), "step").where("doc_id > 1")) for name in ("first stage", "second stage")])
    work = Path(shared_folder(spark), "tidemark")
    before = set(work.glob("*"))
    assert texts(corpus_pipeline.run(spark, str(tmp_path))) == [("2", "two")]
    assert sorted(p.name.rpartition("-")[0] for p in set(work.glob("*")) - before) == ["first-stage", "second-stage"]
