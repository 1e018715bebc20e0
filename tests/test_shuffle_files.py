"""Operators of many steps leave no shuffle files behind."""

import glob
import os
import tempfile
import time

from addrsync.llm.parity_join import near_duplicates


def _shuffle_files(spark):
    base = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return set(glob.glob(f"{base}/**/blockmgr-*/*/shuffle_*.data", recursive=True))


def test_steps_free_their_shuffle_files(spark):
    before = _shuffle_files(spark)
    texts = [(i, f"one two three four five six seven eight nine ten {i % 3}") for i in range(20)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    for _ in range(20):  # Spark deletes them in the background
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.5)
    assert not left
    assert found.collect() == found.collect() and found.count() == 20
