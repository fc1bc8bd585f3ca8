"""The corpus pipeline end to end, on stored documents and on odd rows made up for the test."""

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_the_columns_and_take_effect(spark, tmp_path):
    passage = " ".join(f"shared{i}" for i in range(60))
    own = lambda k, n=300: " ".join(f"w{k}x{i}" for i in range(n))
    rows = [(k, f"{own(k)}\nCommon line\n{own(k + 500, 40)}", "en", "a", 0, "x") for k in range(12)]
    rows += [(20, rows[3][1], "en", "b", 0, "x"), (21, rows[4][1].replace("w4x7 ", "edited "), "en", "b", 0, "x")]
    rows += [(k, f"{own(k)} {passage} {own(k + 700)}", "en", "c", 0, "x") for k in (30, 31)]
    rows += [(k, f"{own(k)} vilest slur", "en", "d", 0, "x") for k in range(40, 52)]
    rows += [(None, None, None, None, None, None), (60, "", "en", "e", 0, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, places string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], int("slur" in r[1])) for r in rows if r[1]], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, kept = docs.columns, []
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.written(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns
        kept.append({r.doc_id: r.text for r in docs.collect()})
    ids = {r[0] for r in rows}
    assert set(kept[0]) == ids - set(range(40, 52))
    assert kept[1][0] == rows[0][1].replace("Common line\n", "") and set(kept[1]) == set(kept[0])
    assert set(kept[2]) == set(kept[0]) - {20, 21}
    assert kept[3][30] == kept[2][30] and kept[3][31] == kept[2][31].replace(passage + " ", "")
    packed = pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept[3])
