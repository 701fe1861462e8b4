"""The score revision feed: validation, latest revision, merge and lateness.

Revisions are identified by ``update_id``; a redelivered revision repeats
the same row, so every operator first keeps one row per ``update_id`` (a
shuffle on a uniformly spread key).  The feed has hot student ids, so no
operator groups rows of one id into a single task: the latest revision per
id is a ``max`` aggregate combined on the map side, and joins on the id go
through the chunked join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from joinwright.operators.ordered import rank_within_groups, running_aggregate
from joinwright.operators.skew import DEFAULT_CHUNK_SIZE, chunked_pair_join, sliced_lookup

SCORES = ("s1", "s2", "s3")


def distinct_updates(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` (redelivered copies are identical)."""
    return updates.dropDuplicates(["update_id"])


def judged_updates(updates: DataFrame, students: DataFrame) -> DataFrame:
    """Distinct revisions with their ``problems`` in a fixed order, empty for good ones.

    ``unknown_student`` (no student row has the id), ``missing_score``,
    ``score_out_of_range`` (below 0 or above 100) and ``clock_skew``
    (received before it was made).  Only the unknown ids, few in a sound feed,
    are looked up for every revision.
    """
    unknown = updates.select("id").distinct().join(students.select("id"), "id", "left_anti")
    rows = sliced_lookup(distinct_updates(updates), unknown.withColumn("_unknown", F.lit(True)), "id")
    missing = F.lit(False)
    out_of_range = F.lit(False)
    for s in SCORES:
        missing = missing | F.col(s).isNull()
        out_of_range = out_of_range | F.coalesce((F.col(s) < 0) | (F.col(s) > 100), F.lit(False))
    checks = [
        (F.col("_unknown").isNotNull(), "unknown_student"),
        (missing, "missing_score"),
        (out_of_range, "score_out_of_range"),
        (F.col("received_at") < F.col("updated_at"), "clock_skew"),
    ]
    problems = F.filter(
        F.array(*(F.when(cond, F.lit(name)) for cond, name in checks)), lambda p: p.isNotNull()
    )
    return rows.withColumn("problems", problems).drop("_unknown")


def validate_updates(updates: DataFrame, students: DataFrame) -> DataFrame:
    """Revisions that cannot be trusted and why: ``update_id, id, problems``."""
    return judged_updates(updates, students).where(F.size("problems") > 0).select("update_id", "id", "problems")


def latest_struct(cols: tuple[str, ...] = ("updated_at", "update_id", *SCORES)) -> Column:
    """Struct ordered by event time, then revision id; its max is the latest revision."""
    return F.struct(*cols)


def latest_per_id(updates: DataFrame) -> DataFrame:
    """Latest revision of each id: ``id, update_id, s1, s2, s3, updated_at``.

    Latest means greatest ``updated_at``, ties broken by greatest
    ``update_id``; arrival order plays no part, so a late revision with an
    older event time never wins.  Redelivered copies do not change a max.
    """
    best = updates.groupBy("id").agg(F.max(latest_struct()).alias("_b"))
    return best.select(
        "id",
        F.col("_b.update_id").alias("update_id"),
        *(F.col(f"_b.{s}").alias(s) for s in SCORES),
        F.col("_b.updated_at").alias("updated_at"),
    )


def upsert_scores(score: DataFrame, updates: DataFrame) -> DataFrame:
    """Scores merged with their revisions; each id ends with its newest values.

    Ids with revisions take the latest one (origin 'update'); others keep
    their last score line (origin 'file').  Both sides are reduced to one
    row per id before a full outer join, so the join itself has no hot key.
    """
    last = (
        score.groupBy("id")
        .agg(F.max_by(F.struct(*SCORES, "line_no"), F.col("line_no")).alias("_f"))
        .select("id", *(F.col(f"_f.{c}").alias(f"f_{c}") for c in (*SCORES, "line_no")))
    )
    latest = latest_per_id(updates).select("id", "update_id", *(F.col(s).alias(f"u_{s}") for s in SCORES))
    merged = last.join(latest, "id", "full_outer")
    from_update = F.col("update_id").isNotNull()
    return merged.select(
        "id",
        *(F.when(from_update, F.col(f"u_{s}")).otherwise(F.col(f"f_{s}")).alias(s) for s in SCORES),
        F.when(from_update, F.lit("update")).otherwise(F.lit("file")).alias("origin"),
        "update_id",
        F.when(from_update, F.lit(None).cast("bigint")).otherwise(F.col("f_line_no")).alias("line_no"),
    )


def late_updates(updates: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Revisions behind an event-time watermark in arrival order.

    The watermark of a revision is the greatest ``updated_at`` among
    revisions with a smaller ``update_id``, minus ``delay``.  The running
    maximum is computed by :func:`running_aggregate`, which splits the
    arrival order into range partitions instead of one global window.
    """
    rows = distinct_updates(updates).select("update_id", "id", "updated_at", "received_at")
    scanned = running_aggregate(rows, "update_id", "updated_at", how="max", inclusive=False, out="_seen")
    watermark = F.col("_seen") - F.expr(f"INTERVAL {delay}")
    return scanned.select("update_id", "id", "updated_at", "received_at", watermark.alias("watermark")).where(
        F.col("updated_at") < F.col("watermark")
    )


def watermark_impact(updates: DataFrame, eligible: DataFrame, qualifies: Column, delays: Sequence[int]) -> DataFrame:
    """What a live join would get wrong if it dropped revisions behind a watermark.

    One row ``delay_hours, late, wrong_latest, wrong_answer`` per delay in hours.  A
    revision is late if its ``updated_at`` lies more than the delay before the greatest
    among revisions received earlier.  ``wrong_latest`` counts ids whose latest revision
    is late, ``wrong_answer`` those of ``eligible`` (``id``, repeats allowed) that meet
    ``qualifies`` by only one of their latest revision and their latest that is in time.
    """
    # One row per time of arrival, so revisions received together do not make each other late.
    arrivals = updates.groupBy("received_at").agg(F.max("updated_at").alias("_newest"))
    seen = running_aggregate(arrivals, "received_at", "_newest", how="max", inclusive=False, out="_seen").select("received_at", "_seen")
    rows = distinct_updates(updates).join(seen, "received_at")
    revision = F.struct("updated_at", "update_id", F.coalesce(qualifies, F.lit(False)).alias("ok"))
    late = {d: F.coalesce(F.col("updated_at") < F.col("_seen") - F.expr(f"INTERVAL {int(d)} HOURS"), F.lit(False)) for d in delays}
    per_id = rows.groupBy("id").agg(
        F.max(revision).alias("_last"),
        *(F.count_if(late[d]).alias(f"_late_{d}") for d in delays),
        *(F.max(F.when(~late[d], revision)).alias(f"_kept_{d}") for d in delays),
    )
    judged = per_id.join(eligible.select("id").distinct().withColumn("_eligible", F.lit(True)), "id", "left")
    counts = []
    for d in delays:
        changed = ~F.col("_last").eqNullSafe(F.col(f"_kept_{d}"))
        flipped = F.col("_eligible") & (F.col("_last.ok") != F.coalesce(F.col(f"_kept_{d}.ok"), F.lit(False)))
        total = F.coalesce(F.sum(f"_late_{d}"), F.lit(0))
        counts.append(F.struct(F.lit(int(d)).alias("delay_hours"), total.alias("late"), F.count_if(changed).alias("wrong_latest"), F.count_if(flipped).alias("wrong_answer")))
    return judged.agg(F.array(*counts).alias("_r")).select(F.inline("_r"))


def utc_month(time: str) -> Column:
    """First day of the calendar month, in UTC, of a timestamp column."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "MM")


def monthly_revisions(updates: DataFrame) -> DataFrame:
    """Each id's latest revision per month it was made in and month it was known from.

    A revision is known from the month it arrived in, or was made in if that is later.
    Columns: ``id, made, known, revision``.
    """
    made = utc_month("updated_at")
    known = F.greatest(made, utc_month("received_at"))
    return updates.groupBy("id", made.alias("made"), known.alias("known")).agg(F.max(latest_struct()).alias("revision"))


def scores_at_close(score: DataFrame, monthly: DataFrame, month: dt.date) -> DataFrame:
    """Every id's scores as known at the end of ``month``: ``month, id, s1, s2, s3, updated_at, update_id``.

    They come from its latest revision, or from its last score line if it had none yet.
    """
    latest = monthly.where(F.col("known") <= F.lit(month)).groupBy("id").agg(F.max("revision").alias("_r"))
    filed = score.groupBy("id").agg(F.max_by(F.struct(*SCORES), "line_no").alias("_f"))
    rows = filed.join(latest, "id", "full_outer")
    values = [F.when(F.col("_r").isNotNull(), F.col(f"_r.{s}")).otherwise(F.col(f"_f.{s}")).alias(s) for s in SCORES]
    return rows.select(F.lit(month).alias("month"), "id", *values, "_r.updated_at", "_r.update_id")


def restated_scores(monthly: DataFrame, closed: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Closed scores that revisions arriving after the close of their month changed.

    Only revisions known later than they were made can do so.  They are few, so only
    they are compared with ``closed``, for each of ``months`` that they came too late for.
    """
    missed = F.filter(F.array(*map(F.lit, months)).cast("array<date>"), lambda m: (m >= F.col("made")) & (m < F.col("known")))
    late = monthly.where(F.col("known") > F.col("made")).select(F.explode(missed).alias("month"), "id", "revision")
    newest = late.groupBy("month", "id").agg(F.max("revision").alias("_r"))
    old = closed.select("month", "id", *(F.col(s).alias(f"closed_{s}") for s in SCORES), F.struct("updated_at", "update_id").alias("_held"))
    compared = newest.join(old, ["month", "id"], "left")
    overtakes = F.col("_held.update_id").isNull() | (F.struct("_r.updated_at", "_r.update_id") > F.col("_held"))
    changed = reduce(lambda a, b: a | b, (~F.col(f"closed_{s}").eqNullSafe(F.col(f"_r.{s}")) for s in SCORES))
    return compared.where(overtakes & changed).select(
        "month", "id", *(f"closed_{s}" for s in SCORES), *(F.col(f"_r.{s}").alias(f"restated_{s}") for s in SCORES), "_r.update_id"
    )


def history_join(students: DataFrame, updates: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """Every student row with every distinct revision of its id.

    The hot id holds a large share of revisions, so the join is chunked:
    the revisions of a hot id are spread over several tasks and the few
    student rows of that id are copied to each.
    """
    revisions = distinct_updates(updates).select("id", "update_id", *SCORES, "updated_at")
    people = students.select("id", "name", "year")
    joined = chunked_pair_join(people, revisions, "id", chunk_size)
    return joined.select("id", "name", "year", "update_id", *SCORES, "updated_at")


def revision_history(updates: DataFrame) -> DataFrame:
    """Each distinct revision with the change from the id's previous one.

    Revisions of an id are ordered by event time, then revision id.  The
    previous revision is found by ranking within ids (range-split, so the
    hot id is spread over several tasks) and joining each revision to the
    one ranked just before it on ``(id, rank)``, a key with no skew.
    Returns ``id, update_id, updated_at, s1, s2, s3, previous_update_id,
    d1, d2, d3``; the first revision of an id has null previous values.
    """
    rows = distinct_updates(updates).select("id", "update_id", "updated_at", *SCORES)
    ranked = rank_within_groups(rows, ["id"], ["updated_at", "update_id"], out="_rank")
    previous = ranked.select(
        "id",
        (F.col("_rank") + 1).alias("_rank"),
        F.col("update_id").alias("previous_update_id"),
        *(F.col(s).alias(f"_p{s}") for s in SCORES),
    )
    joined = ranked.join(previous, ["id", "_rank"], "left")
    deltas = [(F.col(s) - F.col(f"_p{s}")).alias(f"d{s[1:]}") for s in SCORES]
    return joined.select("id", "update_id", "updated_at", *SCORES, "previous_update_id", *deltas)


def qualification_periods(updates: DataFrame, qualifies: Column) -> DataFrame:
    """The periods in which the revision that holds meets ``qualifies``.

    A revision holds from its ``updated_at`` to the id's next later one; of
    several with the same time the greatest ``update_id`` counts.  Returns
    ``id, valid_from, valid_to, revisions``, ``valid_to`` null for a period that
    lasts.  Revisions are ranked within ids over range partitions and joined by
    ``(id, rank)``, so an id with very many is spread over several tasks.
    """
    holding = updates.groupBy("id", "updated_at").agg(F.max(F.struct("update_id", *SCORES)).alias("_r"))
    judged = holding.select("id", "updated_at", *(F.col(f"_r.{s}").alias(s) for s in SCORES))
    judged = judged.select("id", "updated_at", F.coalesce(qualifies, F.lit(False)).alias("_ok"))
    ranked = rank_within_groups(judged, ["id"], ["updated_at"], out="_rank")
    before = ranked.select("id", (F.col("_rank") + 1).alias("_rank"), F.col("_ok").alias("_was"))
    # Where the verdict changes: the first change of an id starts a period, the next ends it, and so on.
    changes = ranked.join(before, ["id", "_rank"], "left").where(F.col("_ok") != F.coalesce("_was", F.lit(False)))
    turns = rank_within_groups(changes.select("id", "updated_at", "_ok", "_rank"), ["id"], ["updated_at"], out="_turn")
    ends = turns.where(~F.col("_ok")).select(
        "id", (F.col("_turn") - 1).alias("_turn"), F.col("updated_at").alias("valid_to"), F.col("_rank").alias("_end")
    )
    totals = ranked.groupBy("id").agg(F.count(F.lit(1)).alias("_total"))
    periods = sliced_lookup(turns.where("_ok").join(ends, ["id", "_turn"], "left"), totals, "id")
    return periods.select(
        "id",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        (F.coalesce("_end", "_total") - F.col("_rank")).cast("bigint").alias("revisions"),
    )
