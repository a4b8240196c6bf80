"""The corpus pipeline on made-up documents: what each stage must drop and keep."""

import numpy as np

import corpus_pipeline
from tests.llm.rows import documents, odd_rows, words


def test_stages_drop_what_they_should(spark, tmp_path):
    import random
    rng = random.Random(2)
    rows = [(i, " ".join(w.replace("w", "of the ") for w in words(rng, 150, 10**6)), "en", f"s{i % 3}", 0) for i in range(60)]
    rows += [(100 + i, r[1].replace(" ", "  "), *r[2:]) for i, r in enumerate(rows[:10])]
    rows += [(200 + i, r[1] + " and more", *r[2:]) for i, r in enumerate(rows[:10])]
    rows += [(300 + i, t, "en", None, 0) for i, t in enumerate([None, "", "12 34"])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left[0] == sorted(r[0] for r in rows if r[0] < 300)
    # Of texts that differ in blanks alone the longer one stays.
    assert left[1] == sorted([*range(10, 60), *range(100, 110), *range(200, 210)])
    assert left[2] == sorted([*range(10, 60), *range(100, 110)])
    assert {*left[3]} <= {*left[2]} and max(map(left[3].count, left[3])) == 2
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in tokens) == left[3]
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.n_tokens > 0 for r in tokens)


def test_duplicates_are_dropped_by_row_not_by_id(spark):
    import random
    rng = random.Random(3)
    a, b, c, d, e = (" ".join(words(rng, 100, 10**6)) for _ in range(5))

    def left(stage, rows):
        return sorted(((r.doc_id, r.text) for r in stage(spark, documents(spark, [(*r, "en", "s", 0) for r in rows]), "").collect()),
                      key=str)

    # A row loaded twice, a row without id that loses to a longer copy, and an id that two texts share.
    exact = [(1, a), (1, a), (None, b), (2, b + "  "), (None, c), (3, d), (3, e), (4, d + " ")]
    assert left(corpus_pipeline.one_of_equal_texts, exact) == sorted(
        [(1, a), (2, b + "  "), (None, c), (3, e), (4, d + " ")], key=str)
    near = [(1, a), (1, a), (None, b + " more"), (2, b), (None, c), (None, c + " more"), (3, d), (4, e), (4, d + " more")]
    got = left(corpus_pipeline.one_of_near_duplicates, near)
    assert [r for r in got if not r[1].startswith(c)] == sorted([(1, a), (2, b), (3, d), (4, e)], key=str)
    assert len(got) == 5


def test_odd_and_no_documents(spark, tmp_path):
    for name, rows in (("odd", odd_rows()), ("none", [])):
        documents(spark, rows, clashing=True).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert corpus_pipeline.run(spark, f"{tmp_path}/{name}").count() <= 2 * len(rows)
