"""Incremental ingest: restarts, a replayed landing and a late file give the batch result."""

import os

from tourcast.operators import listings as L
from tourcast.streaming import ingest

COLS = ingest.RAW_SCHEMA


def raw_rows(spark, rows):
    full = []
    for seq, day, title, price, file in rows:
        full.append((title, f"https://www.gyg.example/rome-l30/{title.lower()}-t{seq % 3}/", price, None,
                     "4.5/5", "(10)", None, day, str(seq), "Global", None, "GYG", "Rome", None, file, seq))
    return spark.createDataFrame(full, COLS)


def land(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def run_once(spark, landing, state, archive, per_trigger=1):
    q = ingest.ingest_incrementally(spark, landing, state, archive, max_files_per_trigger=per_trigger)
    q.awaitTermination()


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_restart_and_late_file(spark, scratch):
    landing, state, archive = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/archive"
    day1 = raw_rows(spark, [(1, "2024-07-01", "Walk", "€10.00", "2024-07-01-Rome-GYG.csv"),
                            (2, "2024-07-01", "Tytul", "Cena", "2024-07-01-Rome-GYG.csv"),
                            (3, "07/01/2024", "Bike", "€12.00", "2024-07-01-Rome-GYG.csv"),
                            (6, "N/A", "Bike", "€12.00", "2024-07-01-Rome-GYG.csv")])
    day2 = raw_rows(spark, [(4, "2024-07-02", "Walk", "€11.00", "2024-07-02-Rome-GYG.csv")])
    land(day1, landing)
    land(day2, landing)
    run_once(spark, landing, state, archive)
    first = rows_of(ingest.refined_table(spark, state))
    # a restart with nothing new changes nothing
    run_once(spark, landing, state, archive)
    assert rows_of(ingest.refined_table(spark, state)) == first
    # a late file for day 1 rebuilds day 1 from all its rows, the copy of row 5 included once
    late = raw_rows(spark, [(5, "2024-07-01 00:00:00", "Boat", "€30.00", "2024-07-03-Rome-GYG.csv"),
                            (5, "2024-07-01 00:00:00", "Boat", "€30.00", "2024-07-03-Rome-GYG.csv")])
    land(late, landing)
    run_once(spark, landing, state, archive)
    expected = L.refined(day1.unionByName(day2).unionByName(late)).select(*L.REFINED_COLUMNS)
    assert rows_of(ingest.refined_table(spark, state)) == rows_of(expected)
    assert sorted(r.ingest_seq for r in ingest.refined_table(spark, state).collect()) == [1, 4, 5]
    quarantined = spark.read.parquet(f"{state}/quarantine").select("ingest_seq").collect()
    assert [r.ingest_seq for r in quarantined] == [3]  # later batches do not repeat it


def test_replayed_batch_is_idempotent(spark, scratch):
    seen, refined, quarantine = f"{scratch}/seen", f"{scratch}/refined", f"{scratch}/q"
    batch = raw_rows(spark, [(1, "2024-07-01", "Walk", "€10.00", "f1"), (2, "2024-07-02", "Bike", "€5.00", "f1")])
    process = ingest._process_batch(spark, seen, refined, quarantine)
    process(batch, 0)
    once = rows_of(spark.read.parquet(refined))
    process(batch, 0)
    assert rows_of(spark.read.parquet(refined)) == once
    assert spark.read.parquet(seen).count() == 2


def test_every_processed_file_is_archived(spark, scratch):
    landing, state, archive = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/archive"

    def files(folder):
        root = folder.removeprefix("file:")
        return sorted(f for _, _, names in os.walk(root) for f in names if f.startswith("part-") or f.startswith("closing"))

    landed = []
    for day in ("01", "02", "03"):
        land(raw_rows(spark, [(int(day), f"2024-07-{day}", "Walk", "€10.00", f"2024-07-{day}-Rome-GYG.csv")]), landing)
        landed = sorted({*landed, *files(landing)})
        if day == "01":
            run_once(spark, landing, state, archive)  # stops before its files are archived
            assert files(landing) == landed
        else:
            rows = ingest.ingest_available(spark, landing, state, archive)
            assert rows.count() == int(day) and files(landing) == []
            assert [f for f in files(archive) if f.startswith("part-")] == landed


def test_a_backlog_rebuilds_each_day_once(spark, scratch, monkeypatch):
    landing, state, archive = f"{scratch}/landing", f"{scratch}/state", f"{scratch}/archive"
    rebuilds, refined = [], L.refined
    monkeypatch.setattr(ingest.L, "refined", lambda rows: rebuilds.append(1) or refined(rows))

    def one(seq):
        return raw_rows(spark, [(seq, "2024-07-01", f"Walk{seq}", "€10.00", f"2024-07-01-City{seq}-GYG.csv")])

    for seq in (1, 2, 3):
        land(one(seq), landing)
    assert ingest.ingest_available(spark, landing, state, archive, max_files_per_trigger=1).count() == 3
    assert len(rebuilds) == 1
    land(one(4), landing)  # a late file of the same day
    ingest.ingest_incrementally(spark, landing, state, archive, rebuild=False).awaitTermination()  # breaks off before the rebuild
    assert ingest.ingest_available(spark, landing, state, archive).count() == 4
    assert len(rebuilds) == 2
