"""What checkpoints leave behind."""

import time

from pyspark.sql import functions as F

from meteolake.session import checkpoint


def test_checkpoints_leave_no_shuffle_files(spark):
    def shuffled():
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().mkString(" ")
        return {b for b in blocks.split() if b.startswith("shuffle_")}

    before = shuffled()
    rows = checkpoint(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).agg(F.count("*").alias("n")))
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 7 and rows.agg(F.sum("n")).first()[0] == 1000
