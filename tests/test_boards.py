"""Boards by serial number: senders, clocks, faults and survival, on made-up logs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from telemetra.operators import boards
from telemetra.plans import landing, recovery
from telemetra.plans import boards as jobs
from telemetra.sources.tables import read_table

T0 = dt.datetime(2026, 10, 1)
LOG = "log_id long, board_serial long, pi_id string, logged_at timestamp_ntz, temperature double, humidity double, failed_reads int"
HALF_HOUR = dt.timedelta(minutes=30)


def _days(count):
    return dt.timedelta(days=count)


@pytest.fixture(scope="module")
def log(spark):
    """Eight boards over 20 days: three get a fault, two fall silent."""
    rng, rows = random.Random(2), []
    for board in range(8):
        end = {5: 7 * 48, 6: 12 * 48 + 5}.get(board, 20 * 48)
        for i in range(end):
            hour = i % 48 / 2
            temperature, failed = 60 + 5 * abs(hour - 12) / 12 + rng.gauss(0, 0.8), int(rng.random() < 0.05)
            if board == 1 and 200 <= i < 330:
                failed = rng.choice([1, 2, 3, 4])
                failed = max(failed, 3) if i == 200 else failed
            if board == 2 and 300 <= i < 400:
                temperature = 61.25
            if board == 3 and 100 <= i < 250:
                temperature += 22
            if rng.random() < 0.02:
                temperature = rng.choice([None, 999.0, float("nan")])
            rows.append((len(rows), board, "1", T0 + i * HALF_HOUR, temperature, 40 + rng.random(), failed))
    return spark.createDataFrame(rows, LOG).repartition(3).cache()


def test_faults_are_dated_to_the_half_hour(log):
    found = {row.board_serial: row for row in boards.board_faults(log).collect()}
    assert {board: row.kind for board, row in found.items()} == {
        1: "checksum_errors", 2: "stuck_temperature", 3: "shifted_temperature",
    }
    for board, start, end in ((1, 200, 330), (2, 300, 400), (3, 100, 250)):
        assert abs(found[board].started_at - T0 - start * HALF_HOUR) <= 2 * HALF_HOUR
        assert abs(found[board].ended_at - T0 - end * HALF_HOUR) <= 12 * HALF_HOUR


def test_survival_counts_those_still_running(log):
    faults = boards.board_faults(log)
    first = {row.board_serial: row.started_at for row in faults.collect()}
    rows, newest = {}, T0 + (20 * 48 - 1) * HALF_HOUR
    for row in log.groupBy("board_serial").agg(F.min("logged_at").alias("a"), F.max("logged_at").alias("b")).collect():
        rows[row.board_serial] = [
            ((row.b - row.a).days, newest - row.b > _days(2)),
            ((first.get(row.board_serial, row.b) - row.a).days, row.board_serial in first),
        ]
    expected = []
    for at, part in enumerate(("board", "sensor")):
        surviving = 1.0
        for age in sorted({ages[at][0] for ages in rows.values() if ages[at][1]}):
            risk = sum(ages[at][0] >= age for ages in rows.values())
            lost = sum(ages[at] == (age, True) for ages in rows.values())
            surviving *= 1 - lost / risk
            expected.append((part, age, risk, lost, pytest.approx(surviving)))
    assert [tuple(row) for row in boards.survival(log, faults).orderBy("part", "age_days").collect()] == expected
    assert len(expected) >= 5
    assert boards.survival(log.limit(0), faults.limit(0)).collect() == []


def test_clock_drift_of_planted_clocks(spark):
    clocks = {1: (20.0, 80e-6), 2: (-5.0, -40e-6), 3: (0.0, 0.0)}
    rows = []
    for board, (error, drift) in clocks.items():
        for i in range(500):
            at = i * 1800
            # The third board starts again in 2021 after 300 samples.
            off = error + drift * at if board != 3 or i < 300 else -181_000_000.0
            rows.append((board, T0 + dt.timedelta(seconds=at), T0 + dt.timedelta(seconds=int(at + off))))
    rows.append((None, None, T0))
    attributed = spark.createDataFrame(rows, "board_serial long, sampled_at timestamp_ntz, datetime_fetched timestamp_ntz")
    found = {(row.board_serial, row.samples): row for row in boards.clock_drift(attributed).collect()}
    assert set(found) == {(1, 500), (2, 500), (3, 300), (3, 200)}
    for board in (1, 2):
        row, (error, drift) = found[board, 500], clocks[board]
        assert abs(row.drift_ppm - drift * 1e6) < 1 and abs(row.error_s - error) < 1 and row.misfit_s < 1
    assert found[3, 200].error_s == -181_000_000


def test_every_sample_is_delivered_or_landed_once(spark, odd_dir):
    log, messages = read_table(spark, odd_dir, "board_log"), jobs.accepted_board_messages(spark, odd_dir)
    landed = recovery.land_unsent_samples(spark, odd_dir)
    _, table, _ = landing.lasting_tables(spark, "recovered", odd_dir)
    count = spark.table(table).count()
    assert landed.count() and recovery.land_unsent_samples(spark, odd_dir).count() == landed.count()
    assert spark.table(table).count() == count
    assert boards.undelivered_samples(messages.limit(0), log).join(landed, "log_id", "left_anti").count() > 0
