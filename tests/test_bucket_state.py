"""A batch rewrites only the buckets that it touches, and can be repeated."""

import os

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from draftlens.sources.buckets import BucketState

COUNTS = StructType([StructField("k", LongType()), StructField("n", LongType())])


def add(spark, state, version, keys):
    rows = spark.createDataFrame([(k, 1) for k in keys], COUNTS)
    state.update(version, rows, lambda old: old.unionByName(rows).groupBy("k").agg(F.sum("n").alias("n")))


def counts(state, **options):
    return {r.k: r.n for r in state.read(**options).collect()}


def bucket_folders(state):
    return {(v, b) for v in os.listdir(state.base) for b in os.listdir(f"{state.base}/{v}") if b.startswith("bucket=")}


def test_small_batches_write_their_buckets_only(spark, tmp_path):
    state = BucketState(spark, str(tmp_path), COUNTS, ["k"], buckets=16)
    assert counts(state) == {}
    add(spark, state, 1, range(200))
    add(spark, state, 2, [7, 7])
    assert counts(state) == {**dict.fromkeys(range(200), 1), 7: 3}
    written = [b for v, b in bucket_folders(state) if v == "version=2"]
    assert len(written) == 1 and len(bucket_folders(state)) == 17
    assert state.touched(spark.createDataFrame([(7, 0)], COUNTS)) == [int(written[0].split("=")[1])]


def test_a_repeated_version_gives_the_same_state(spark, tmp_path):
    state = BucketState(spark, str(tmp_path), COUNTS, ["k"], buckets=4)
    for version in (1, 2, 3, 3):
        add(spark, state, version, [1, 2])
    # After an interruption another run repeats the last version.
    later = BucketState(spark, str(tmp_path), COUNTS, ["k"], buckets=99)
    assert later.buckets == 4
    add(spark, later, 3, [1, 2])
    assert counts(later) == {1: 3, 2: 3} and counts(later, below=3) == {1: 2, 2: 2}


def test_old_buckets_go_when_no_repeat_can_need_them(spark, tmp_path):
    state = BucketState(spark, str(tmp_path), COUNTS, ["k"], buckets=1)
    for version in range(1, 6):
        add(spark, state, version, [1])
    assert {v for v, _ in bucket_folders(state)} == {"version=4", "version=5"}
    add(spark, BucketState(spark, str(tmp_path), COUNTS, ["k"]), 6, [1])
    assert {v for v, _ in bucket_folders(state)} == {"version=4", "version=5", "version=6"}  # another run's stay
    assert counts(state) == {1: 6}
