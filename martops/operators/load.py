"""How busy workers were, and how pipelines failed and recovered, from run histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martops.operators.running import running_total

HOUR, DAY = 3_600_000_000, 86_400_000_000  # microseconds


def _number(at: Column, unit: int) -> Column:
    """Which hour or day since 1970 (UTC) a time in microseconds falls into."""
    return F.floor(at / F.lit(unit)).cast("long")


def running_intervals(tasks: DataFrame, as_of: dt.datetime) -> DataFrame:
    """hostname, start and end (microseconds since 1970) of every task that ran.

    Tasks still running end at ``as_of``. Repeated rows count once; rows
    without worker, start or usable end drop out.
    """
    end = F.coalesce("end_date", F.when(F.col("state") == "running", F.lit(as_of)))
    return (
        tasks.select("id", "hostname", F.unix_micros("start_date").alias("start"), F.unix_micros(end).alias("end"))
        .where(F.col("hostname").isNotNull() & (F.col("start") < F.col("end")))
        .dropDuplicates()
        .drop("id")
    )


def peak_load(intervals: DataFrame) -> DataFrame:
    """Most intervals open at once per hostname and UTC day, and when that was first so.

    A sweep over all starts and ends: each adds or takes one, and the sum up to
    an instant is the number open from then on. Ends are exclusive. Starts and
    ends of one instant are added up first, so the sums are over instants, hour
    by hour. Days without any are filled in while intervals stay open.
    """
    changes = intervals.select("hostname", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).cast("long").alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).cast("long").alias("change")),
    ))).groupBy("hostname", "at").agg(F.sum("change").alias("change"))

    # What is open at midnight counts for the new day, so every day gets that instant.
    days = changes.groupBy("hostname", _number(F.col("at"), DAY).alias("day")).agg(F.sum("change").alias("change"))
    by_day = Window.partitionBy("hostname").orderBy("day")
    days = days.select("hostname", "day", F.sum("change").over(by_day).alias("left_open"), F.lead("day").over(by_day).alias("next"))
    midnights = days.select("hostname", (F.col("day") * DAY).alias("at"), F.lit(0).cast("long").alias("change"))
    changes = changes.union(midnights).groupBy("hostname", "at").agg(F.sum("change").alias("change"))

    open_ = running_total(changes, "hostname", _number(F.col("at"), HOUR), ["at"], "change", "open")
    best = open_.groupBy("hostname", _number(F.col("at"), DAY).alias("day")).agg(F.max(F.struct("open", (-F.col("at")).alias("earliest"))).alias("best"))
    busy = best.select("hostname", "day", F.col("best.open").alias("peak"), (-F.col("best.earliest")).alias("at"))
    quiet = days.where((F.col("left_open") > 0) & (F.col("next") > F.col("day") + 1)).select(
        "hostname", F.explode(F.sequence(F.col("day") + 1, F.col("next") - 1)).alias("day"), F.col("left_open").alias("peak")
    )
    return busy.union(quiet.withColumn("at", F.col("day") * DAY)).where("peak > 0").select(
        "hostname", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "peak", F.timestamp_micros("at").alias("peak_at")
    )


def failure_streaks(runs: DataFrame, piece: Column | None = None) -> DataFrame:
    """Unbroken series of failed runs per pipeline, and whether a success followed.

    Runs are ordered by execution_date, then id. Failed runs of a pipeline
    belong together exactly if the same number of successes came before them,
    so a history is counted in pieces (days unless ``piece`` says otherwise)
    and streaks that cross their borders meet again in one group.
    """
    ended = runs.where(F.col("state").isin("success", "failed")).select(
        "dag_id", "id", "execution_date", (F.col("state") == "success").cast("long").alias("success"), "state"
    )
    piece = _number(F.unix_micros("execution_date"), DAY) if piece is None else piece
    counted = running_total(ended, "dag_id", piece, ["execution_date", "id"], "success", "successes")
    run = F.struct("execution_date", "id")
    streaks = counted.where("state = 'failed'").groupBy("dag_id", "successes").agg(
        F.min(run).alias("first"), F.max(run).alias("last"), F.count("*").alias("runs")
    )
    totals = ended.groupBy("dag_id").agg(F.sum("success").alias("all_successes"))
    return streaks.join(totals, "dag_id").select(
        "dag_id", F.col("first.id").alias("first_run"), F.col("last.id").alias("last_run"),
        F.col("first.execution_date").alias("failed_from"), F.col("last.execution_date").alias("failed_to"),
        "runs", (F.col("all_successes") > F.col("successes")).alias("recovered"),
    )
