"""Streaming upkeep: split, reordered input with a stop and restart ends equal to the batch job."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sheaf.plans import race, reimbursement
from sheaf.streaming import jobs, upkeep


def _write_parts(df, folder: str, n: int, order_col: str, descending: bool) -> list[str]:
    """Split a table into ``n`` Parquet folders by an ordering column (newest first when descending)."""
    order = F.col(order_col).desc() if descending else F.col(order_col)
    ordered = df.withColumn("_part", F.ntile(n).over(Window.orderBy(order)))
    paths = []
    for i in range(1, n + 1):
        path = os.path.join(folder, f"part{i:02d}")
        ordered.where(F.col("_part") == i).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def test_race_results_survive_restart_and_late_fetches(spark, data_root, tmp_path):
    pages = spark.read.parquet(os.path.join(data_root, "odd", "race_pages.parquet"))
    staging = str(tmp_path / "staging")
    # newest fetches first, so earlier fetches of an address arrive late
    parts = _write_parts(pages, staging, 4, "fetched_at", descending=True)
    source = tmp_path / "source"
    source.mkdir()
    root = str(tmp_path / "run")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), source / f"p{i}_{f}")
        if i in (1, 3):
            got = jobs.maintain_race_results(spark, str(source), root, files_per_batch=1)
    want = race.results(pages)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_class_facts_survive_restart(spark, data_root, tmp_path):
    rows = spark.read.parquet(os.path.join(data_root, "odd", "sheet_rows.parquet"))
    staging = str(tmp_path / "staging")
    parts = _write_parts(rows.withColumn("_k", F.xxhash64("workbook", "sheet", "row_num")),
                         staging, 3, "_k", descending=False)
    source = tmp_path / "source"
    source.mkdir()
    root = str(tmp_path / "run")
    for i, part in enumerate(parts):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), source / f"p{i}_{f}")
        got = jobs.maintain_class_facts(spark, str(source), root, files_per_batch=2)
    want = reimbursement.class_facts(rows)
    got = got.select(*want.columns)
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_month_of_another_year_does_not_replace_its_facts(spark, tmp_path):
    # made-up sheets: the tail of 2022 also has a column of 2021
    def sheet(year, half, month):
        header = ["Code ATC2", "Libellé ATC2", "Taux de remboursement", f"Montant remboursé {month}"]
        cells = [["banner"]] * 5 + [header, ["A01", "x", "65%", "1.5"], ["Total"]]
        return [(f"f/{year}_{half}.xlsx", f"{year}_atc2_100_non_100", i, c) for i, c in enumerate(cells)]

    rows = spark.createDataFrame(
        sheet(2021, "head", "2021-01") + sheet(2021, "tail", "2021-07") + sheet(2022, "head", "2022-01")
        + sheet(2022, "tail", "2021-07"), "workbook string, sheet string, row_num bigint, cells array<string>")
    rows.coalesce(1).write.parquet(str(tmp_path / "source"))
    got = jobs.maintain_class_facts(spark, str(tmp_path / "source"), str(tmp_path / "run"))
    months = {(str(r.month), r.amount) for r in got.collect()}
    assert months == {("2021-01-01", 1.5), ("2021-07-01", 3.0), ("2022-01-01", 1.5)}
    assert got.exceptAll(reimbursement.class_facts(rows)).count() == 0


def test_a_batch_touches_only_what_it_brings(spark, data_root, tmp_path, monkeypatch):
    pages = spark.read.parquet(os.path.join(data_root, "odd", "race_pages.parquet"))
    first, second = _write_parts(pages, str(tmp_path / "staging"), 2, "fetched_at", descending=False)
    parsed = []
    parse = race.finisher_rows
    monkeypatch.setattr(race, "finisher_rows", lambda p, *a, **k: parsed.append({r[0] for r in p.select("page_id").collect()}) or parse(p, *a, **k))
    source = tmp_path / "source"
    source.mkdir()
    for part in (first, second):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), source / f"{os.path.basename(part)}_{f}")
        jobs.maintain_race_results(spark, str(source), str(tmp_path / "run"), files_per_batch=100)
    own = [{r[0] for r in spark.read.parquet(p).where("http_status = 200").select("page_id").collect()} for p in (first, second)]
    assert parsed == own and not own[0] & own[1]

    rows = upkeep.landed_rows(spark, str(tmp_path / "run" / "landing"), ["_bucket"], ["=3"])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "_bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert {r[0] for r in rows.select("_bucket").distinct().collect()} <= {3}


def test_a_group_of_many_batches_is_recomputed_once(spark, tmp_path, monkeypatch):
    source, computed = str(tmp_path / "source"), []
    for day in range(3):
        spark.range(10).selectExpr("id % 2 AS g", f"id + {day} AS v").coalesce(1).write.mode("append").parquet(source)

    def total(rows):
        computed.append({r.g for r in rows.select("g").distinct().collect()})
        return rows.groupBy("g").agg(F.sum("v").alias("v"))

    def run():
        upkeep.run_available(jobs.parquet_stream(spark, source, 1), str(tmp_path / "landing"), str(tmp_path / "target"),
                             str(tmp_path / "checkpoint"), ["g"], total)
        return {r.g: r.v for r in upkeep.read_target(spark, str(tmp_path / "target"), ["g", "v"]).collect()}

    with monkeypatch.context() as stopped:  # after the last batch, before the target is written
        stopped.setattr(upkeep, "refresh_target", lambda *a: (_ for _ in ()).throw(InterruptedError))
        with pytest.raises(InterruptedError):
            run()
    assert run() == {0: 75, 1: 90} and computed == [{0, 1}]
    spark.createDataFrame([(1, 10)], "g bigint, v bigint").coalesce(1).write.mode("append").parquet(source)
    assert run() == {0: 75, 1: 100} and computed == [{0, 1}, {1}]


def test_landed_files_do_not_grow_with_the_funds(spark, tmp_path):
    # made-up sheets of many funds, each spread over both input files
    cells = {5: ["Code ATC2", "Libellé ATC2", "Taux de remboursement"], 6: ["A01", "x", "65%", "1.5"], 7: ["Total"]}
    rows = []
    for fund in range(100):
        for half, month in (("head", "2021-01"), ("tail", "2021-07")):
            for i in range(8):
                row = cells.get(i, ["banner"]) + ([f"Montant remboursé {month}"] if i == 5 else [])
                rows.append((f"fund{fund}/2021_{half}.xlsx", "2021_atc2_100_non_100", i, row))
    table = spark.createDataFrame(rows, "workbook string, sheet string, row_num bigint, cells array<string>")
    source = str(tmp_path / "source")
    for part in range(2):
        table.where(F.col("row_num") % 2 == part).coalesce(1).write.mode("append").parquet(source)
    got = jobs.maintain_class_facts(spark, source, str(tmp_path / "run"), files_per_batch=1)
    assert got.count() == 200 and got.exceptAll(reimbursement.class_facts(table)).count() == 0
    folders = {f for f, _, files in os.walk(tmp_path / "run" / "landing") if any(x.endswith(".parquet") for x in files)}
    assert len(folders) <= 2 * jobs.SHEET_BUCKETS
