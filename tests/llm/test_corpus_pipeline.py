"""Stages of the corpus pipeline. All texts here are made up for the tests."""

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, text_hash string, doc_key int, spans int, removed_runs int"
WORDS = {"aa": ["kala", "mita", "sana", "tupa"], "bb": ["wroth", "schlep", "gruff", "thrum"]}


def prose(rnd, lang, n):
    return " ".join(rnd.choice(WORDS[lang]) + rnd.choice("abcdef") + rnd.choice("aeiou") for _ in range(n))


def table(spark, rows):
    """Documents with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "h", 1, 2, 3) for i, t, lang in rows], SCHEMA)


def test_near_copies_from_four_fifths_similarity_go(spark):
    words = [f"w{i}" for i in range(60)]
    # Of 56 shingles each, 50 are shared in the first case (0.81 of the union) and 49 in the second (0.78).
    rows = [(1, " ".join(words)), (2, " ".join([*words[:54], *"abcdef"])), (3, " ".join([*words[:53], *"ghijklm"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()) == [1, 3]


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rnd = random.Random(1)
    a, b, c = (prose(rnd, "aa", 40) for _ in range(3))
    rows = [(5, a, "aa"), (3, a + " end", "aa"), (5, b, "aa"), (None, c, "aa"), (None, c, "aa"), (None, c + " end", "aa"), (7, None, "aa"), (8, "", "aa"), (9, " ", "aa")]
    left = corpus_pipeline.one_of_each(spark, table(spark, rows), "").collect()
    assert {(r.doc_id, r.text) for r in left} - {(None, c), (None, c + " end")} == {(3, a + " end"), (5, b), (7, None), (8, ""), (9, " ")}
    assert len(left) == 6 and {tuple(r)[3:] for r in left} == {("h", 1, 2, 3)}


def test_stages_keep_columns_and_odd_rows(spark, tmp_path):
    spark.createDataFrame([(1, prose(random.Random(9), "bb", 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rnd = random.Random(2)
    shared = "\n".join(prose(rnd, "aa", 12) for _ in range(2))
    leak = prose(rnd, "bb", 20) + " " + prose(random.Random(9), "bb", 30)
    docs = table(spark, [(1, shared + "\n" + prose(rnd, "aa", 30), "aa"), (2, shared + "\nown line", "aa"), (3, shared, "aa"), (None, None, None), (4, leak, "bb"), (5, "", "aa")])
    lines = corpus_pipeline.unique_lines(spark, docs, str(tmp_path))
    assert lines.schema == docs.schema and {r.doc_id: r.text for r in lines.collect()}[2] == "own line" and lines.count() == 5
    clean = corpus_pipeline.no_benchmarks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {1, 2, 3, None, 5}
    known = corpus_pipeline.known_language(spark, docs, str(tmp_path))
    assert known.schema == docs.schema and {r.doc_id for r in known.collect()} == {1, 2, 3, 4}


def test_whole_run(spark, tmp_path, tokenizer_dir):
    rnd = random.Random(3)
    texts = [(i, prose(rnd, lang, 50), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    rows = texts + [(100, texts[0][1] + " end", "aa"), (101, None, None), (102, "", None), (None, prose(rnd, "bb", 50), None)]
    for name, found in (("some", rows), ("none", [])):
        folder = str(tmp_path / name)
        table(spark, found).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, texts[1][1])] if found else [], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        ids = corpus_pipeline.run(spark, folder).collect()
        assert sorted((r.doc_id is None, r.doc_id) for r in ids) == ([(False, i) for i in range(40) if i != 1] + [(True, None)] if found else [])
        assert all(r.lossless and r.n_tokens for r in ids)
    assert os.environ["TOKENIZER_DIR"] == tokenizer_dir
