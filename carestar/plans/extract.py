"""Treatments for outside research, without names, source ids or exact dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ages from here on are reported as this one, because few people reach them.
OLDEST = 90

_BLOCK = 64


def keyed_token(kind: str, value: Column, key: bytes) -> Column:
    """HMAC-SHA256 of ``<kind>:<value>`` under ``key`` as 64 hex digits, from Spark's own functions.

    Without the key, tokens can't be worked out from the ids, although these are easy to list.
    Plans of the query contain the padded key: treat query logs as secret.
    """
    if not key:
        raise ValueError("the key of the tokens is empty")
    if len(key) > _BLOCK:
        raise ValueError(f"the key of the tokens has more than {_BLOCK} bytes")
    padded = key.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in padded)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(f"{kind}:"), value.cast("string")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def full_years(born: Column, day: Column) -> Column:
    """Birthdays from ``born`` to ``day``; one on 29 February counts from 1 March in other years. Null if not born yet."""
    had_birthday = F.month(day) * 100 + F.dayofmonth(day) >= F.month(born) * 100 + F.dayofmonth(born)
    years = F.year(day) - F.year(born) - F.when(had_birthday, 0).otherwise(1)
    return F.when(born <= day, years)


def deidentified_extract(dim_patient: DataFrame, dim_appointment: DataFrame, fact: DataFrame, key: bytes) -> DataFrame:
    """One row per treatment with tokens in place of the patient's and the visit's id.

    Equal ids get equal tokens as long as ``key`` stays the same. Names, doctors and dates finer
    than the year are left out, and ages of 90 and more become 90.
    """
    people = dim_patient.select("patient_id", "gender", "dob")
    visits = dim_appointment.select("appointment_id", "patient_id", "start_time").join(people, "patient_id")
    age = full_years(F.col("dob"), F.to_date("start_time"))
    described = visits.select(
        "appointment_id",
        keyed_token("patient", F.col("patient_id"), key).alias("person_token"),
        keyed_token("visit", F.col("appointment_id"), key).alias("visit_token"),
        "gender",
        F.when(age > OLDEST, OLDEST).otherwise(age).cast("int").alias("age_years"),
        F.year("start_time").alias("visit_year"),
    )
    return fact.join(described, "appointment_id").select(
        "person_token", "visit_token", "gender", "age_years", "visit_year", "treatment_type", "duration_minutes", "cost"
    )
