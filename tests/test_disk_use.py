"""Jobs of many steps leave no shuffle files of finished steps on disk. All rows are made up for the test."""

from __future__ import annotations

import gc

from crashcube.llm import near_duplicates


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = disk.getAllFiles()
    return {name for k in range(files.size()) if (name := files.apply(k).getName()).startswith("shuffle_")}


def test_near_duplicates_free_their_shuffles(spark):
    gc.collect()
    texts = [" ".join(f"w{(k // 2) * 50 + i}" for i in range(40 + k % 2)) for k in range(20)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = shuffle_files(spark)
    found = near_duplicates.classes(documents)
    assert not shuffle_files(spark) - before
    assert len({r["class_id"] for r in found.collect()}) == 10
