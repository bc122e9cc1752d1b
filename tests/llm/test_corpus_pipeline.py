"""The pipeline's stages one by one, on texts made up for these tests."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed, words=120):
    draw = random.Random(seed)
    common, rare = ["the", "of", "and", "to"], ["".join(draw.choice(["ka", "lo", "mi", "ter", "sun"]) for _ in range(3 + (words > 1000))) for _ in range(300 + words)]
    return " ".join(draw.choice(common) if k % 4 == 0 else draw.choice(rare) for k in range(words))


def test_each_stage_acts_and_keeps_columns_of_any_name(spark, tmp_path):
    leaked = " ".join(prose(90).split()[:40])
    texts = {1: prose(1), 2: prose(1), 3: prose(2), 4: "too short", 5: f"{prose(3)} {leaked} {prose(4)}", 6: f"{prose(5)} ann@mail.example.com",
             7: None, 8: prose(6, 150_000)}
    docs = spark.createDataFrame([(id, text, "x", 0, 5) for id, text in texts.items()],
                                 "doc_id long, text string, quality string, row int, _row int")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left, stages = docs, dict(corpus_pipeline.STAGES)
    for name, expected in (("quality rules", {1, 2, 3, 5, 6, 8}), ("near duplicates", {1, 3, 5, 6, 8}),
                           ("benchmark decontamination", {1, 3, 6, 8}), ("personal data", {1, 3, 6, 8})):
        left = stages[name](spark, left, str(tmp_path)).persist()
        assert {row.doc_id for row in left.collect()} == expected and left.columns == docs.columns, name
    kept = {row.doc_id: row.text for row in left.collect()}
    assert kept[1] == texts[1] and kept[8] == texts[8] and "ann@mail" not in kept[6] and "@" in kept[6]
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {1, 3, 6, 8}


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
