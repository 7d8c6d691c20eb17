"""The stages take effect, keep clean documents and stand odd rows. Texts, insults and credentials are made up."""

from __future__ import annotations

import random
import string

from corpus_pipeline import STAGES, run


def test_stages(spark, tmp_path):
    rng = random.Random(6)

    def prose(n=80):
        return " ".join("".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))) for _ in range(n))

    rows = [(i, prose() + (" you grumblefink, total grumblefink" if i % 4 == 0 else ""), "en", f"src{i % 3}", 1) for i in range(400)]
    rows[1] = (1, prose() + " password=hunter2hunter2", "en", "src1", 5)
    rows += [(900 + i, rows[2][1], "en", "src0", None) for i in range(5)]
    rows += [(None, None, None, None, None), (950, "", None, "src0", 0), (951, "", None, "src0", 0), rows[3]]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    result = run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in result]
    assert set(range(400)) & set(ids) == {i for i in range(400) if i % 4}
    assert len(ids) == 301 and len(set(ids)) == 301  # one of the empty texts stays
    assert all(r.lossless for r in result)

    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in STAGES:
        out = stage(spark, table, str(tmp_path))
        if name != STAGES[-1][0]:
            assert out.columns == docs.columns
        if name == "secrets":
            assert out.where("text like '%hunter2%'").count() == 0
        assert stage(spark, table.limit(0), str(tmp_path)).count() == 0
