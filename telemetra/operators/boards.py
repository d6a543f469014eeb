"""Boards by their serial numbers: who sent what, when sensors fail, how long boards last.

A board's own log names it by serial number and has the true time of each
sample. Messages carry neither: many boards share a device id, and their clocks
drift or start anew after a reset. What both have in common are the measured
values, and that a sample is posted within a minute.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.timecols import MICROS_PER_DAY, MICROS_PER_SECOND, wall_micros
from telemetra.operators import quality

#: How far a posted value may be from the logged one, and how many seconds after
#: its sampling a message may be accepted.
TOLERANCE = 0.01
POSTED_WITHIN_S = 60
#: Width of the temperature steps by which samples and messages meet.
_STEP = 0.05


def _step(value: Column) -> Column:
    return F.when(F.abs(value) < 1e9, F.floor(value / _STEP))


def _keyed(messages: DataFrame) -> DataFrame:
    """A row for each place where a sample that fits the message can be: its
    minute, and one or two steps of temperature."""
    reach = TOLERANCE * 1.001
    steps = F.array_distinct(F.array(_step(F.col("temperature") - reach), _step(F.col("temperature") + reach)))
    minute = F.floor(F.unix_micros("publish_time") / (POSTED_WITHIN_S * MICROS_PER_SECOND))
    return messages.withColumn("step", F.explode(steps)).withColumn("minute", minute)


def _places(log: DataFrame) -> DataFrame:
    minute = F.floor(F.col("sampled_us") / (POSTED_WITHIN_S * MICROS_PER_SECOND))
    samples = log.select(
        "log_id",
        "board_serial",
        F.col("logged_at").alias("sampled_at"),
        wall_micros(F.col("logged_at")).alias("sampled_us"),
        F.col("temperature").alias("logged_f"),
        F.col("humidity").alias("logged_rh"),
    )
    return samples.withColumn("step", _step(F.col("logged_f"))).withColumn("minute", F.explode(F.array(minute, minute + 1)))


def _fits() -> Column:
    delay = F.unix_micros("publish_time") - F.col("sampled_us")
    near = (F.abs(F.col("temperature") - F.col("logged_f")) <= TOLERANCE) & (F.abs(F.col("humidity") - F.col("logged_rh")) <= TOLERANCE)
    return near & delay.between(0, POSTED_WITHIN_S * MICROS_PER_SECOND)


def attribute_messages(messages: DataFrame, log: DataFrame) -> DataFrame:
    """For each ``msg_id`` of the accepted ``messages`` the board that sent it
    and when it took the sample: ``board_serial`` and ``sampled_at``, both null
    when samples of several boards fit or none does. Of several samples of one
    board the latest counts.

    The two tables are joined by minute and temperature, so that no task holds
    all of a device or a moment, and a message is compared with few samples.
    """
    places = _places(log).withColumnsRenamed({"step": "of_step", "minute": "of_minute"})
    found = _keyed(messages).join(
        places, (F.col("step") == F.col("of_step")) & (F.col("minute") == F.col("of_minute")) & _fits(), "left"
    )
    boards = found.groupBy("msg_id").agg(
        *[F.any_value(name).alias(name) for name in ("pi_id", "temperature", "humidity", "datetime_fetched")],
        F.min("board_serial").alias("board_serial"),
        F.max("board_serial").alias("other"),
        F.max("sampled_at").alias("sampled_at"),
    )
    alone = F.col("board_serial") == F.col("other")
    return boards.select(
        "msg_id", "pi_id", F.when(alone, F.col("board_serial")).alias("board_serial"), F.when(alone, F.col("sampled_at")).alias("sampled_at"),
        "temperature", "humidity", "datetime_fetched",
    )


def undelivered_samples(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Logged samples that fit no accepted message, as readings with their
    ``log_id``. Samples that no sensor could have measured are left out."""
    places = _places(log).select("log_id", "sampled_us", "logged_f", "logged_rh", "step", "minute")
    delivered = places.join(_keyed(messages), ["step", "minute"]).where(_fits()).select("log_id").distinct()
    readings = log.select("log_id", F.col("logged_at").alias("datetime_fetched"), "temperature", "humidity", "pi_id")
    return quality.plausible(readings).join(delivered, "log_id", "left_anti")


def clock_drift(attributed: DataFrame, restart_s: float = 60.0) -> DataFrame:
    """How each board's clock runs, from ``attribute_messages``: a straight line
    through its error for every stretch between restarts or corrections, where
    the error changes by more than ``restart_s`` from one sample to the next.

    ``error_s`` is how far the clock was ahead at ``started_at``, and
    ``drift_ppm`` how many seconds it gains in a million; ``misfit_s`` is the
    error's typical distance from the line. A board's history is as long as its
    life, so it fits in a task however large the fleet.
    """
    board = Window.partitionBy("board_serial").orderBy("sampled_at", "error_s")
    error = (wall_micros(F.col("datetime_fetched")) - wall_micros(F.col("sampled_at"))) / MICROS_PER_SECOND
    rows = attributed.where("board_serial is not null").select("board_serial", "sampled_at", error.alias("error_s")).distinct()
    jumps = F.abs(F.col("error_s") - F.lag("error_s").over(board)) > restart_s
    rows = rows.withColumn("jump", F.coalesce(jumps, F.lit(False)).cast("int")).withColumn("stretch", F.sum("jump").over(board))
    # Times count from the start of a stretch, which keeps the sums small.
    first = F.min("sampled_at").over(Window.partitionBy("board_serial", "stretch"))
    rows = rows.withColumn("started_at", first)
    after = (wall_micros(F.col("sampled_at")) - wall_micros(F.col("started_at"))) / MICROS_PER_SECOND
    rows = rows.withColumn("after_s", after)
    slope = F.coalesce(F.regr_slope("error_s", "after_s"), F.lit(0.0))
    return rows.groupBy("board_serial", "started_at").agg(
        F.max("sampled_at").alias("ended_at"),
        F.count("*").alias("samples"),
        F.coalesce(F.regr_intercept("error_s", "after_s"), F.avg("error_s")).alias("error_s"),
        (slope * 1e6).alias("drift_ppm"),
        F.sqrt(F.greatest(F.var_pop("error_s") - slope * slope * F.var_pop("after_s"), F.lit(0.0))).alias("misfit_s"),
    )


#: Kinds of faults that a board's log shows, each with the evidence needed.
FAULT_EVIDENCE = {"checksum_errors": 10.0, "stuck_temperature": 5.0, "shifted_temperature": 25.0}


def board_faults(log: DataFrame) -> DataFrame:
    """When the sensor of a board began to misbehave and until when:
    ``board_serial, pi_id, kind, started_at, ended_at, samples, score``.

    Evidence for a fault adds up from sample to sample and never falls below
    nothing; normal samples take from it. A fault is reported where it exceeds
    what FAULT_EVIDENCE says, from the first sample that added to it to the one
    where it was greatest. Evidence is

    * for ``checksum_errors``, the refused reads of a sample less one;
    * for ``stuck_temperature``, each sample with the very same temperature as
      the one before or after; any other ends it;
    * for ``shifted_temperature``, the distance from what the board measures at
      that hour in that month, in its usual deviations less four.

    Nothing but its own samples is needed to judge a board, one window per
    serial number; no id is shared there.
    """
    valid = quality.TEMPERATURE_SPAN_F
    temperature = F.when(F.col("temperature").between(*valid), F.col("temperature"))
    rows = log.select("board_serial", "pi_id", "log_id", "logged_at", "failed_reads", temperature.alias("temperature"))
    rows = rows.withColumn("month", F.year("logged_at") * 12 + F.month("logged_at")).withColumn("hour", F.hour("logged_at"))
    usual = rows.groupBy("board_serial", "month", "hour").agg(F.median("temperature").alias("usual"))
    rows = rows.join(usual, ["board_serial", "month", "hour"]).withColumn("off", F.abs(F.col("temperature") - F.col("usual")))
    spread = rows.groupBy("board_serial", "month").agg(F.greatest(F.median("off") * 1.4826, F.lit(1.0)).alias("spread"))
    rows = rows.join(spread, ["board_serial", "month"])

    board = Window.partitionBy("board_serial").orderBy("logged_at", "log_id")
    before = F.last("temperature", ignorenulls=True).over(board.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("temperature", ignorenulls=True).over(board.rowsBetween(1, Window.unboundedFollowing))
    rows = rows.withColumn("repeats", (F.col("temperature") == before) | (F.col("temperature") == after))
    same = F.when(F.col("repeats"), 1.0).when(F.col("temperature").isNotNull(), -1e6).otherwise(0.0)
    evidence = {
        "checksum_errors": F.col("failed_reads") - F.lit(1.0),
        "stuck_temperature": same,
        "shifted_temperature": F.coalesce(F.least(F.col("off") / F.col("spread"), F.lit(12.0)) - 4, F.lit(0.0)),
    }
    faults = [F.struct(F.lit(kind).alias("kind"), value.alias("gain"), F.lit(FAULT_EVIDENCE[kind]).alias("needed")) for kind, value in evidence.items()]
    rows = rows.select("board_serial", "pi_id", "log_id", "logged_at", F.inline(F.array(*faults)))

    # The evidence at a sample is the sum so far less the smallest sum before.
    board = Window.partitionBy("board_serial", "kind").orderBy("logged_at", "log_id")
    rows = rows.withColumn("total", F.sum("gain").over(board))
    lowest = F.least(F.min("total").over(board), F.lit(0.0))
    rows = rows.withColumn("evidence", F.col("total") - lowest)
    rows = rows.withColumn("spell", F.sum((F.col("evidence") <= 0).cast("int")).over(board)).where("evidence > 0")
    top = F.max_by("logged_at", F.struct("evidence", "logged_at"))
    found = rows.groupBy("board_serial", "kind", "spell").agg(
        F.max_by("pi_id", "logged_at").alias("pi_id"),
        F.min("logged_at").alias("started_at"),
        top.alias("ended_at"),
        F.count("*").alias("samples"),
        F.max("evidence").alias("score"),
        F.first("needed").alias("needed"),
    )
    return found.where("score > needed").select("board_serial", "pi_id", "kind", "started_at", "ended_at", "samples", "score")


def survival(log: DataFrame, faults: DataFrame, silent_days: float = 2) -> DataFrame:
    """How long boards last, and how long their sensors go without a fault:
    ``part, age_days, at_risk, lost, surviving`` for each age in full days at
    which any was lost. Those still running count as long as they were seen.

    A board is lost if its last sample is more than ``silent_days`` before the
    newest of all; a sensor at the first of its ``faults`` (``board_serial``,
    ``started_at``), and one without a fault is still running.
    """
    boards = log.groupBy("board_serial").agg(F.min("logged_at").alias("first"), F.max("logged_at").alias("last"))
    newest = log.agg(F.max("logged_at").alias("newest"))
    first_fault = faults.groupBy("board_serial").agg(F.min("started_at").alias("fault"))
    boards = boards.join(first_fault, "board_serial", "left").join(F.broadcast(newest))
    start, end, fault = (wall_micros(F.col(name)) for name in ("first", "last", "fault"))
    silent = wall_micros(F.col("newest")) - end > silent_days * MICROS_PER_DAY
    parts = F.array(
        F.struct(F.lit("board").alias("part"), (end - start).alias("age"), silent.alias("gone")),
        F.struct(F.lit("sensor").alias("part"), (F.coalesce(fault, end) - start).alias("age"), fault.isNotNull().alias("gone")),
    )
    ages = boards.select(F.inline(parts)).groupBy("part", F.floor(F.col("age") / MICROS_PER_DAY).cast("int").alias("age_days"))
    ages = ages.agg(F.count("*").alias("boards"), F.sum(F.col("gone").cast("long")).alias("lost"))
    # One row per day of age from here on.
    older = Window.partitionBy("part").orderBy(F.desc("age_days"))
    lost = ages.withColumn("at_risk", F.sum("boards").over(older)).where("lost > 0")
    younger = Window.partitionBy("part").orderBy("age_days")
    surviving = F.product(1 - F.col("lost") / F.col("at_risk")).over(younger)
    return lost.select("part", "age_days", "at_risk", "lost", surviving.alias("surviving"))
