"""The whole pipeline over a small table made up for the test."""

from collections import Counter

import corpus_pipeline
from tests.llm.cases import SCHEMA, passage, rows


def test_documents_become_packed_sequences(spark, scratch):
    data = [*rows(), *((k, passage(k, 60 + k % 90), "en", "web", 0, 1, "") for k in range(100, 400))]
    spark.createDataFrame(data, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, scratch).cache()
        kept[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
        assert docs.columns == columns or name == "packing"
    made_up = set(range(100, 400))
    assert set(kept["quality rules"]) == made_up | {1, 5, 6, 7, 8, 9, 12, 13}
    assert {1, 9, *made_up} <= set(kept["near-duplicates"]) and 7 not in kept["near-duplicates"]
    assert max(kept["near-duplicates"].values()) == 1
    assert set(kept["repeated passages"]) == set(kept["near-duplicates"])
    assert set(kept["source mixing"]) == set(kept["packing"]) <= set(kept["repeated passages"])
    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == docs.columns
    pieces = sorted((r.sequence_id, r.offset, r.length) for r in found.collect())
    ends: dict[int, int] = {}
    for sequence, offset, length in pieces:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 2048
    assert sorted(r.doc_id for r in found.collect()) == sorted(kept["packing"].elements())
