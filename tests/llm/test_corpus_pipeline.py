import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def text(seed, n=80):
    return " ".join(f"w{seed}x{i}" for i in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    leak = text("item", 20)
    rows = [(1, text(1)), (2, text(1)), (3, text(3) + " " + leak), (4, text(4) + " token=" + "0f" * 20), (5, "short"), (6, None),
            (7, "again and again " * 40)]  # the token is made up for the test
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.simpleString() == "struct<doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint>"
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4]]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda p: (p.doc_id, p.start))
    whole = {i: tokenizer.decode(np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces if p.doc_id == i])[:-1].tolist()) for i in (1, 4)}
    assert whole == {1: text(1), 4: text(4) + " [secret]"}
