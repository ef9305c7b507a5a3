"""What the feeds say about a whole population: who is known, how long they live, which codes go with death.

Records are first counted per patient and day, or per patient and code.  A patient
who holds a large share of all records is then no more than the days of one life.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def member_number(member: Column) -> Column:
    """A member id as a number ('007' is 7), NULL if it isn't a whole number."""
    text = F.trim(member)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("long"))


def split_feeds(feeds: dict[str, tuple[DataFrame, Column, Column]]) -> tuple[DataFrame, DataFrame]:
    """``(patient_id, day)`` of all records, and ``(feed, member, day)`` of those without a usable patient id.

    ``feeds`` maps a name to its table, id column and day.  Text ids are read as numbers.
    """
    parts = [table.select(F.lit(name).alias("feed"), member.cast("string").alias("member"), day.alias("day"))
             for name, (table, member, day) in feeds.items()]
    rows = reduce(DataFrame.unionByName, parts).withColumn("patient_id", member_number(F.col("member")))
    return rows.where("patient_id is not null").select("patient_id", "day"), rows.where("patient_id is null").drop("patient_id")


#: Records that one task of the register counts, on average.
TASK_RECORDS = 1_000_000


def patient_registry(patients: DataFrame, outcomes: DataFrame, records: DataFrame) -> DataFrame:
    """Each patient of any table once, with sex, birth, death and the span of their records.

    ``patients`` has ``subject_id, sex, dob, dod``; ``outcomes`` has ``patient_id, timestamp, label``.
    The earliest report of a death counts.  Records without a day count, but have no place in time.
    Nearly every record has a day of its own, so a task's memory grows with the records it is
    given; their number is bounded, however large the files are.
    """
    day = lambda c: F.to_date(F.substring(F.trim(c), 1, 10).try_cast("date"))
    born = patients.select(F.col("subject_id").alias("patient_id"), "sex", day("dob").alias("birth_day"), day("dod").alias("dod"))
    reported = outcomes.groupBy("patient_id").agg(F.min(F.when(F.col("label") == 1, F.col("timestamp"))).alias("reported"))
    life = born.join(reported, "patient_id", "full").select(
        "patient_id", "sex", "birth_day", F.least("dod", "reported").alias("death_day"))
    parts = max(1, -(-records.count() // TASK_RECORDS))
    days = records.repartition(parts, "patient_id", "day").groupBy("patient_id", "day").agg(F.count(F.lit(1)).alias("n"))
    late = F.sum(F.when(F.col("day") > F.col("death_day"), F.col("n")))
    days, life = (frame.repartition(parts, "patient_id") for frame in (days, life))
    return days.join(life, "patient_id", "full").where("patient_id is not null").groupBy("patient_id").agg(
        F.max("sex").alias("sex"), F.max("birth_day").alias("birth_day"), F.max("death_day").alias("death_day"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_records"), F.coalesce(late, F.lit(0)).alias("n_after_death"))


def survival_times(entries: DataFrame, exits: DataFrame, group: str) -> DataFrame:
    """``(group, days, died)`` per patient and group, without those who died before they entered.

    ``entries`` has ``patient_id``, the group and a ``day``, of which the first counts;
    ``exits`` has ``patient_id, exit_day, died``, one row each.
    """
    first = entries.groupBy("patient_id", group).agg(F.min("day").alias("entry_day"))
    days = F.datediff("exit_day", "entry_day")
    return first.join(exits, "patient_id").select(group, days.alias("days"), "died").where("days >= 0")


def survival_curve(times: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate per group: one row for each time at which someone died.

    Patients are counted per group and time first, so that a window holds at most the days of a life.
    """
    counts = times.groupBy(group, "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("died").alias("n_deaths"))
    later = Window.partitionBy(group).orderBy(F.desc("days"))
    earlier = Window.partitionBy(group).orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(later)).where("n_deaths > 0")
    stay = 1 - F.col("n_deaths") / F.col("n_at_risk")
    return at_risk.select(group, "days", "n_at_risk", "n_deaths", F.product(stay).over(earlier).alias("survival"))


def usual_descriptions(events: DataFrame) -> DataFrame:
    """``(event_id, description)``: each code's most frequent description, ties to the first in binary order."""
    counts = events.where("event_description is not null").groupBy("event_id", "event_description").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct(-F.col("n"), F.col("event_description").alias("description")))
    return counts.groupBy("event_id").agg(best.alias("best")).select("event_id", "best.description")


def code_risk(had: DataFrame) -> DataFrame:
    """Risk ratio of death and Pearson's chi-square per code, from distinct ``(patient_id, label, event_id)`` rows.

    The population is every patient with a row.  A ratio is NULL if nobody is without the
    code or none of them died; the statistic is NULL if a row or column of its table is empty.
    """
    people = had.select("patient_id", "label").distinct().agg(F.count(F.lit(1)).alias("people"), F.count_if(F.col("label") == 1).alias("dead"))
    codes = had.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_patients"), F.count_if(F.col("label") == 1).alias("n_deceased"))
    n, a, people_, dead = (F.col(c).cast("double") for c in ("n_patients", "n_deceased", "people", "dead"))
    without, died_without = people_ - n, dead - a
    ratio = F.when(died_without > 0, (a / n) / (died_without / without))
    margins = n * without * dead * (people_ - dead)
    cross = a * (without - died_without) - (n - a) * died_without
    chi = F.when(margins > 0, people_ * cross * cross / margins)
    return codes.crossJoin(F.broadcast(people)).select("event_id", "n_patients", "n_deceased", ratio.alias("risk_ratio"), chi.alias("chi_square"))
