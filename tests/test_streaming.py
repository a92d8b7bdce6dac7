"""Streaming jobs: files arriving over several runs, restarts, late rows."""

import datetime as dt

from pyspark.sql import functions as F

from merchwise.operators.aggregates import style_week_rollup
from merchwise.operators.joins import join_sales_products
from merchwise.schemas import PRODUCTS, WEEKLY_SALES
from merchwise.streaming.aggregates import LATE_ROWS, KeyedTotals, LateRowsStream, StyleWeekStream
from merchwise.streaming.ingest import read_ingested, read_quarantined, start_weekly_sales_ingest
from tests.fixtures import base_rows, other_measures, sales_row
from tests.helpers import norm

W = dt.date(2023, 3, 19)


def arrivals():
    """Made-up load files: the fixture's sales, then late and invalid rows."""
    rows = base_rows()["weekly_sales"]
    late = [
        sales_row("A1", "M", dt.date(2023, 1, 1), other_measures(5, 1), load_ts=dt.datetime(2023, 3, 1)),
        sales_row("A1", "M", W, other_measures(7, 1), load_ts=dt.datetime(2023, 3, 28, 0, 0, 1)),
        sales_row("A1", "M", W, other_measures(7, 1), load_ts=dt.datetime(2023, 3, 27, 23, 59)),
    ]
    bad = [
        sales_row(None, "M", W, other_measures(1, 1)),
        sales_row("A1", "M", dt.date(2023, 3, 18), other_measures(1, 1)),
    ]
    return [rows[:6], rows[6:] + late, bad + late[:1]]


def write_file(spark, rows, folder, i):
    spark.createDataFrame(rows, WEEKLY_SALES).coalesce(1).write.parquet(f"{folder}/load-{i}")


def run_ingest(spark, src, out):
    for q in start_weekly_sales_ingest(spark, f"{src}/*", f"{out}/valid", f"{out}/q", f"{out}/ckpt"):
        q.awaitTermination()


def test_stream_ingest_resumes_without_loss_or_duplicates(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    files = arrivals()
    write_file(spark, files[0], src, 0)
    run_ingest(spark, src, out)
    run_ingest(spark, src, out)
    for i, rows in enumerate(files[1:], start=1):
        write_file(spark, rows, src, i)
    run_ingest(spark, src, out)
    every = [r for f in files for r in f]
    valid = [r for r in every if r[0] and r[1] and r[2] and r[2].isoweekday() == 7]
    got = sorted(tuple(norm(x) for x in r) for r in read_ingested(spark, f"{out}/valid").collect())
    assert got == sorted(tuple(norm(x) for x in r) for r in valid)
    reasons = sorted(r["reason"] for r in read_quarantined(spark, f"{out}/q").collect())
    assert reasons == ["not sunday", "null key"]


def test_style_week_stream_matches_batch_totals(spark, tmp_path):
    src = str(tmp_path / "src")
    products = spark.createDataFrame(base_rows()["products"], PRODUCTS)
    stream = StyleWeekStream(str(tmp_path / "agg"), n=2)
    files = arrivals()
    for i, rows in enumerate(files):
        write_file(spark, rows, src, i)
        stream.start(spark, f"{src}/*", products).awaitTermination()
    every = spark.createDataFrame([r for f in files for r in f], WEEKLY_SALES).filter(
        F.col("brd_cd").isNotNull() & F.col("end_dt").isNotNull()
    )
    batch = style_week_rollup(join_sales_products(every, products)).select(
        "brd_cd", "style_cd", "end_dt", "sale_amt", "sale_qty"
    )
    got = sorted(tuple(norm(x) for x in r) for r in stream.read_totals(spark).collect())
    assert got == sorted(tuple(norm(x) for x in r) for r in batch.collect())
    top = stream.read_top_ten(spark).filter((F.col("brd_cd") == "M") & (F.col("end_dt") == W))
    assert [r["style_cd"] for r in top.orderBy("ranking").collect()] == ["A", "B"]


def test_late_rows_counted_after_eight_days(spark, tmp_path):
    src = str(tmp_path / "src")
    stream = LateRowsStream(str(tmp_path / "late"))
    files = arrivals()
    for i, rows in enumerate(files):
        write_file(spark, rows, src, i)
    stream.start(spark, f"{src}/*").awaitTermination()
    stream.start(spark, f"{src}/*").awaitTermination()
    got = {(r["brd_cd"], r["end_dt"]): (r["late_rows"], r["max_delay_days"]) for r in stream.read(spark).collect()}
    expected = {}
    for r in (r for f in files for r in f):
        brand, week, loaded = r[1], r[2], r[-1]
        if brand is None or week is None:
            continue
        if loaded > dt.datetime.combine(week + dt.timedelta(days=8), dt.time()):
            n, delay = expected.get((brand, week), (0, 0))
            expected[(brand, week)] = (n + 1, max(delay, (loaded.date() - week).days))
    assert got == expected
    assert got[("M", W)] == (2, 9)


def test_totals_read_few_files_after_many_batches(spark, tmp_path):
    totals = KeyedTotals(str(tmp_path), LATE_ROWS, ["brd_cd", "end_dt"])
    totals.table.most_runs = 4
    weeks = [W - dt.timedelta(days=7 * i) for i in range(7)]
    expected = {}
    for batch in range(15):
        week = weeks[batch % 7]
        rows = [("M", week, batch, 1)] + [(None, week, batch, 2)] * (batch % 2)
        expected |= {r[:2]: r for r in rows}
        for _ in range(1 + (batch == 9)):  # one batch is replayed
            totals.publish(spark.createDataFrame(rows, LATE_ROWS), batch)
    # A restarted job finds the same table.
    current = KeyedTotals(str(tmp_path), LATE_ROWS, ["brd_cd", "end_dt"]).current(spark)
    assert {r[:2]: tuple(r) for r in current.collect()} == expected
    assert len({f.split("run=")[1].split("/")[0] for f in current.inputFiles() if "/data/" in f}) <= 4


def test_stream_ingest_writes_one_file_a_week(spark, tmp_path):
    for i in range(4):
        write_file(spark, arrivals()[0], tmp_path / "in", i)
    run_ingest(spark, tmp_path / "in", tmp_path / "out")
    files = [f.parent.name for f in (tmp_path / "out").rglob("end_dt=*/*.parquet")]
    assert files and len(files) == len(set(files))
