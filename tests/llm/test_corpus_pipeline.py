"""The whole corpus preparation on small made-up tables."""

import random

import pytest

import corpus_pipeline


@pytest.mark.parametrize("labelled", [False, True])
def test_what_is_left_is_packed(spark, tmp_path, labelled):
    # Texts, labels and the credential are made up for this test.
    r = random.Random(5)
    text = lambda words=60: " ".join("w%d" % r.randrange(10**5) for _ in range(words))
    item, copied = text(30), text(200)
    docs = [(1, copied), (2, copied), (3, text() + " " + item + " end"), (4, "token = q7Zx81LmPd03RtYw55 " + text()), (5, text())]
    docs += [(k, text() + (" vilewords" if k % 2 else "")) for k in range(10, 40)] + [(50, None), (51, "")]
    tables = {"documents": spark.createDataFrame([(k, t, "s", "mine") for k, t in docs], "doc_id long, text string, source string, toxicity string")
              .selectExpr("*", "length(text) as n_chars"),
              "labels": spark.createDataFrame([(k, 1, k % 2) for k in range(10, 40) if labelled], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    packed = {p.doc_id for p in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed == {1, 4, 5, 50} | {k for k in range(10, 40) if not (labelled and k % 2)}
