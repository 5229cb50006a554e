"""Row numbering within files against a brute-force ranking."""

import random

from pyspark.sql import functions as F

from retail_staging.operators.lineage import rank_by_line


def test_rank_by_line_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for file_id in range(1, 6):
        lines = rng.sample(range(2, 400), 60)
        rows += [(file_id, n) for n in lines]
        rows += [(file_id, lines[0])]  # a repeated record shares its rank
    # One file holds most of the records, as a hot file would.
    rows += [(9, n) for n in range(2, 3000, 3)]
    df = spark.createDataFrame(rows, "file_id long, line_no long").repartition(7)
    got = {(r.file_id, r.line_no, r.stg_row_number) for r in rank_by_line(df, bucket_lines=16).collect()}
    expected = set()
    for file_id in {r[0] for r in rows}:
        lines = [n for f, n in rows if f == file_id]
        for n in set(lines):
            expected.add((file_id, n, 1 + sum(1 for m in lines if m < n)))
    assert got == expected


def test_rank_by_line_is_dense_without_repeats(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("file_id"), (F.col("id") * 2 + 2).alias("line_no"))
    ranked = rank_by_line(df, bucket_lines=64)
    per_file = ranked.groupBy("file_id").agg(F.min("stg_row_number").alias("lo"), F.max("stg_row_number").alias("hi"),
                                            F.countDistinct("stg_row_number").alias("n"), F.count("*").alias("c"))
    for r in per_file.collect():
        assert r.lo == 1 and r.hi == r.c == r.n
