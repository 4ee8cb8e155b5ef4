"""Bodies of fetches that were not chosen are dropped while the log is scanned."""

from pages_fixture import log_rows

from draftlens.sources import pages as P


def test_filter_loses_no_chosen_row_and_few_others_pass(spark):
    ids = spark.range(0, 40_000, 10).withColumnRenamed("id", "fetch_id")
    log = spark.range(40_000).withColumnRenamed("id", "fetch_id")
    left = {r.fetch_id for r in P.probably_chosen(log, ids, "fetch_id").collect()}
    assert left >= set(range(0, 40_000, 10)) and len(left) < 4_000 + 0.1 * 36_000
    assert P.probably_chosen(log, ids.filter("fetch_id < 0"), "fetch_id").count() == 0


def test_latest_pages_are_filtered_in_the_scan_and_exact(spark, tmp_path):
    rows = [{"player_id": f"P{i % 50}", "fetch_id": i, "html": f"<p>{i}</p>", "minute": i // 50} for i in range(500)]
    log_rows(spark, rows + rows[-3:]).write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    latest = P.latest_player_pages(log)
    assert sorted(r.fetch_id for r in latest.select("fetch_id", "html").collect()) == list(range(450, 500))
    assert "getbit" in latest._jdf.queryExecution().optimizedPlan().toString()


def test_tasks_follow_the_chosen_rows(spark, monkeypatch):
    log = spark.range(1000).withColumnRenamed("id", "fetch_id")
    monkeypatch.setattr(P, "TOKENIZE_BYTES_PER_TASK", 80)  # the whole log would take 100 tasks
    assert P.parse_partitions(log) == 100
    assert P.parse_partitions(log, log.filter("fetch_id < 200")) == 20
    assert P.parse_partitions(log, log.limit(1)) == int(spark.conf.get("spark.sql.shuffle.partitions"))
