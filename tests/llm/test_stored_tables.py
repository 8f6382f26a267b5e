"""Intermediate tables whose rows are large."""

import pyarrow.dataset as ds
from pyspark.sql import functions as F

from contrail.llm.store import stored


def test_large_rows_are_kept_in_small_groups(spark):
    rows = spark.range(30, numPartitions=1).select("id", F.sequence(F.col("id") * 1_000_000, F.col("id") * 1_000_000 + 300_000).alias("numbers"))
    written = stored(rows, "large", large_rows=True)
    groups = [f.row_groups for f in ds.dataset([p.removeprefix("file://") for p in written.inputFiles()]).get_fragments()]
    assert max(g.num_rows for own in groups for g in own) <= 4
    assert sorted(r.id for r in written.where(F.size("numbers") == 300_001).select("id").collect()) == list(range(30))
