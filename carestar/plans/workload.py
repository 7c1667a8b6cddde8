"""How visits lie in time: doctors booked for several patients at once, and gaps between a patient's visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import hour_bucket, minutes_between
from ..operators.sequence import previous_value, running_max_before
from ..schemas import SOURCE_ORDER
from .star import flag_overlaps, with_star


def doctor_overlap_load(dim_appointment: DataFrame) -> DataFrame:
    """Largest number of simultaneous visits per doctor and day with visits in progress.

    A sweep over starts (+1) and ends (-1). Within an hour, a running sum gives the balance after
    each event; between hours, the balance is carried through one row per doctor and hour. A visit
    that lasts for months costs two events, not one row for each of its days: the days between two
    hours with events are filled from the balance carried over them. Ends come before starts of the
    same moment, and belong to the hour that they close, so a visit ending at midnight does not
    touch the next day.
    """
    start = dim_appointment.select("doctor_id", F.col("start_time").alias("at"), F.lit(1).alias("step"), F.col("start_time").alias("inside"))
    last_moment = F.col("end_time") - F.expr("INTERVAL '0.000001' SECOND")
    end = dim_appointment.select("doctor_id", F.col("end_time").alias("at"), F.lit(-1).alias("step"), last_moment.alias("inside"))
    events = start.union(end).withColumn("hour", hour_bucket("inside")).withColumn("day", F.to_date("inside"))
    # Events of one moment and kind are added up first.
    steps = events.groupBy("doctor_id", "day", "hour", "at", "step").agg(F.sum("step").alias("change"))
    upto = Window.partitionBy("doctor_id", "hour").orderBy("at", "step")
    hours = (
        steps.withColumn("balance", F.sum("change").over(upto))
        .groupBy("doctor_id", "day", "hour")
        .agg(F.sum("change").alias("change"), F.max("balance").alias("most"))
    )
    by_hour = Window.partitionBy("doctor_id").orderBy("hour")
    carried = hours.withColumn("after", F.sum("change").over(by_hour)).withColumn("next_day", F.lead("day").over(by_hour))
    before = F.col("after") - F.col("change")
    in_hour = carried.select("doctor_id", F.col("day").alias("visit_day"), F.greatest(before, before + F.col("most")).alias("n"))
    between = carried.where((F.col("after") > 0) & (F.col("next_day") > F.col("day"))).select(
        "doctor_id", F.explode(F.sequence(F.date_add("day", 1), "next_day")).alias("visit_day"), F.col("after").alias("n")
    )
    return in_hour.union(between).groupBy("doctor_id", "visit_day").agg(F.max("n").alias("max_simultaneous"))


DOCTOR_OVERLAP_LOAD_SQL = with_star(""", days AS (
  SELECT doctor_id, start_time, end_time,
         unnest(generate_series(start_time::DATE, (end_time - INTERVAL 1 microsecond)::DATE, INTERVAL 1 DAY))::DATE AS visit_day
  FROM dim_appointment),
instants AS (SELECT DISTINCT doctor_id, visit_day, greatest(start_time, visit_day::TIMESTAMP) AS at FROM days)
SELECT doctor_id, visit_day, max(n) AS max_simultaneous FROM (
  SELECT i.doctor_id, i.visit_day, i.at, count(*) AS n
  FROM instants i JOIN dim_appointment v ON v.doctor_id = i.doctor_id AND v.start_time <= i.at AND v.end_time > i.at
  GROUP BY ALL)
GROUP BY ALL""")


def visit_gap_report(kept_visits: DataFrame) -> DataFrame:
    """Minutes between each visit and the patient's visits before it; first visits are absent.

    ``gap_minutes`` looks back to the previous visit only, as the overlap flag does.
    ``free_minutes`` counts from the latest end among all earlier visits, so a visit inside a long
    one is seen however many short visits lie between: ``missed_overlap`` marks those that the flag
    misses. ``kept_visits`` carry their file position, which settles equal start times.
    """
    order = ["start_time", *SOURCE_ORDER]
    visits = kept_visits.select("patient_id", "appointment_id", "start_time", "end_time", *SOURCE_ORDER)
    visits = flag_overlaps(visits).withColumn("hour", hour_bucket("start_time"))
    visits = visits.withColumn("visit", F.struct("appointment_id", "end_time"))
    visits = previous_value(visits, "patient_id", "hour", order, "visit", "previous")
    visits = running_max_before(visits, "patient_id", "hour", order, "end_time", "latest_end")
    free = minutes_between("latest_end", "start_time")
    return visits.where(F.col("previous").isNotNull()).select(
        "patient_id",
        "appointment_id",
        F.col("previous.appointment_id").alias("previous_appointment_id"),
        minutes_between("previous.end_time", "start_time").alias("gap_minutes"),
        free.alias("free_minutes"),
        ((free < 0) & ~F.col("has_overlap")).alias("missed_overlap"),
    )
