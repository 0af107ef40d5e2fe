"""Landed API responses: envelopes, quarantine and per-user fetch outcomes.

Each landed row is one HTTP attempt: ``(response_id, uid, requested_at,
attempt, status_code, body)``.  A response is *good* when its status is 200
and its body is one complete JSON object whose member ``data`` is an array.
White space around the object does not matter.  A body is parsed once, below
any filter on what it holds, and every record field is read as text, so ``1`` and ``"1"`` both give ``'1'`` and
escaped and raw Unicode give the same text.  A failed fetch never looks like
an empty one: an error object, an HTML page or a cut-off body gives a NULL
``data``, while an empty history is an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore import concert
from encore.functions.casts import utc_day
from encore.functions.columns import once


def whole_object(body: Column) -> Column:
    """A body that is one complete JSON object, as a variant; NULL for any other body.

    The parser stops after the first JSON value.  Set into a list before a zero, a body
    that is one whole object is followed by that zero and by nothing else.
    """
    def first(listed: Column) -> Column:
        alone = (F.try_variant_get(listed, "$[1]", "string") == "0") & F.try_variant_get(listed, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))

    return once(F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]"))), first)


def data_list(body: Column, fields: list[str]) -> Column:
    """The records of a complete response body, each field as text; NULL for any other body."""
    records = F.try_variant_get(whole_object(body), "$.data", "array<variant>")
    return F.transform(records, lambda r: F.struct(*[F.try_variant_get(r, f"$.{f}", "string").alias(f) for f in fields]))


def parse_envelopes(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``data`` (the parsed record list or NULL) and ``is_good``."""
    good = (F.col("status_code") == 200) & F.col("data").isNotNull()
    parsed = responses.withColumn("data", data_list(F.col(body), concert.ATTENDANCE_FIELDS))
    return parsed.withColumn("is_good", F.coalesce(good, F.lit(False)))


def unnested(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` beside ``record_index`` and ``_rec`` for every record of the good responses.

    Responses without records leave an empty row behind, which goes after the bodies have
    been parsed; a filter on the list itself would parse them a second time.
    """
    data = F.when(F.col("status_code") == 200, data_list(F.col("body"), concert.ATTENDANCE_FIELDS))
    rows = responses.withColumn("data", data).select(*columns, F.posexplode_outer("data").alias("record_index", "_rec"))
    return rows.where("record_index IS NOT NULL")


def bad_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot deliver records, with the reason ``status`` or ``body``."""
    parsed = parse_envelopes(responses)
    reason = F.when(F.col("status_code") != 200, "status").otherwise("body")
    return parsed.where(~F.col("is_good")).select("response_id", "uid", "status_code", reason.alias("reason"))


def envelope_unnest(responses: DataFrame) -> DataFrame:
    """One row per record of every good response, stamped with request uid and index."""
    rows = unnested(responses, "response_id", F.col("uid").try_cast("bigint").alias("request_uid"))
    return rows.select("response_id", "request_uid", "record_index",
                       *[F.col(f"_rec.{f}").alias(f) for f in concert.ATTENDANCE_FIELDS])


def _final_pick(parsed: DataFrame) -> DataFrame:
    """Per requested uid: attempts and the final good response (newest, then highest id)."""
    order = F.when(F.col("is_good"), F.struct("requested_at", "response_id"))
    final = F.struct("response_id", F.size("data").alias("n"))
    return parsed.groupBy(F.col("uid").try_cast("bigint").alias("uid")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.when(F.col("is_good"), final), order).alias("_final"),
    )


def fanout_outcomes(responses: DataFrame) -> DataFrame:
    """Per requested uid: attempts, final good response, outcome and record count.

    ``ok`` when the final good response has records, ``empty`` when its list is
    empty and ``failed`` when no attempt was good.  One aggregation with
    ``max_by`` picks the final response without a window over a user's rows.
    """
    picked = _final_pick(parse_envelopes(responses))
    n = F.col("_final.n")
    outcome = F.when(F.col("_final").isNull(), "failed").when(n > 0, "ok").otherwise("empty")
    return picked.select(
        "uid", "attempts", F.col("_final.response_id").alias("final_response_id"), outcome.alias("outcome"),
        n.cast("bigint").alias("record_count"),
    )


def fanout_records(responses: DataFrame, with_time: bool = False) -> DataFrame:
    """The records of each requested uid's final good response.

    The final response ids come from the same aggregation as the outcomes and
    are joined back to the responses by their unique id.  With
    ``with_time`` the response's ``requested_at`` is kept as ``fetched_at``.
    """
    finals = _final_pick(parse_envelopes(responses)).where(F.col("_final").isNotNull()).select(
        F.col("_final.response_id").alias("response_id"), F.col("uid").alias("request_uid"))
    extra = [F.col("requested_at").alias("fetched_at")] if with_time else []
    rows = unnested(responses.join(finals, "response_id", "inner"), "request_uid", *extra)
    return rows.select("request_uid", "record_index",
                       *[F.col(f"_rec.{f}").alias(f) for f in concert.ATTENDANCE_FIELDS],
                       *(["fetched_at"] if with_time else []))


def delivered_histories(responses: DataFrame) -> DataFrame:
    """The records of each user's last good response that has any, as attendance rows.

    ``responses`` has ``fetch_id``, ``uid``, ``loaded_at``, ``attempt``, ``status_code`` and
    ``body``.  Of records that repeat a ``showid`` the last one counts.
    """
    parsed = parse_envelopes(responses).where(F.col("is_good") & (F.size("data") > 0))
    order = F.struct("loaded_at", "attempt", "fetch_id")
    final = parsed.groupBy(F.col("uid").try_cast("bigint").alias("uid")).agg(
        F.max_by(F.struct("loaded_at", "data"), order).alias("_final")).where("uid IS NOT NULL")
    records = final.select("uid", "_final.loaded_at", F.posexplode("_final.data").alias("_place", "_rec"))
    records = records.groupBy("uid", F.col("_rec.showid").alias("showid")).agg(F.max_by(F.struct("loaded_at", "_rec"), "_place").alias("_last"))
    names = [c for c in concert.ATTENDANCE_FIELDS if c not in ("uid", "showid")]
    return records.select("uid", "showid", *[F.col(f"_last._rec.{c}").alias(c) for c in names], F.col("_last.loaded_at").alias("loaded_at"))


def with_histories(target: DataFrame, delivered: DataFrame) -> DataFrame:
    """Stored and delivered rows, of which ``last_histories`` keeps those that count."""
    return target.withColumn("_delivered", F.lit(False)).unionByName(delivered.withColumn("_delivered", F.lit(True)))


def last_histories(rows: DataFrame) -> DataFrame:
    """Each user's delivered rows in place of the stored ones; users without any keep theirs."""
    user = Window.partitionBy("uid").orderBy("uid", "showid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.withColumn("_any", F.max("_delivered").over(user)).where("_delivered = _any").drop("_delivered", "_any")


def fetched_attendance(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attendance rows delivered by the fan-out and the uids whose fetch came back empty.

    Rows are the final good response's records keyed by the requested uid,
    stamped with the response time as ``loaded_at``.  Failed uids appear in
    neither output, so their stored rows are never touched.
    """
    records = fanout_records(responses, with_time=True)
    rows = records.select(
        F.col("request_uid").alias("uid"),
        *[F.col(f) for f in concert.ATTENDANCE_FIELDS if f != "uid"],
        F.col("fetched_at").alias("loaded_at"),
    )
    empty = fanout_outcomes(responses).where(F.col("outcome") == "empty").select("uid")
    return rows, empty


def child_rows(responses: DataFrame, parent: str) -> DataFrame:
    """Every list in the response bodies, one row per element and member.

    ``child_table`` is ``parent``, two underscores and the list's name.  An element that is
    no object has the one column ``value``.  Bodies that are not one complete object, and
    empty lists, give no rows.
    """
    members = responses.select("response_id", F.explode(F.try_variant_get(whole_object(F.col("body")), "$", "map<string,variant>")).alias("name", "list"))
    elements = members.select(F.concat(F.lit(f"{parent}__"), "name").alias("child_table"), "response_id",
                              F.posexplode(F.try_variant_get("list", "$", "array<variant>")).alias("list_index", "element"))
    columns = F.coalesce(F.try_variant_get("element", "$", "map<string,variant>"), F.create_map(F.lit("value"), "element"))
    cells = elements.select("child_table", "response_id", "list_index", F.explode(columns).alias("column_name", "cell"))
    return cells.select("child_table", "response_id", "list_index", "column_name", F.try_variant_get("cell", "$", "string").alias("value"))


def last_complete_run(responses: DataFrame, resources: list[str]) -> dict[str, int]:
    """The final good response of each resource in the last UTC day on which all have one.

    Returns response ids by resource, or nothing when no day is complete.
    """
    good = responses.where(F.col("resource").isin(resources) & (F.col("status_code") == 200) & data_list(F.col("body"), ["id"]).isNotNull())
    final = good.groupBy(utc_day("requested_at").alias("day"), "resource").agg(
        F.max_by("response_id", F.struct("requested_at", "response_id")).alias("response_id"))
    days = final.groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct("resource", "response_id"))).alias("ids"))
    return days.where(F.size("ids") == len(resources)).agg(F.max_by("ids", "day")).first()[0] or {}


def records_of(responses: DataFrame, response_id: int, columns: list[str]) -> DataFrame:
    """The records of one response with their positions in its list, as text columns."""
    chosen = responses.where(F.col("response_id") == response_id)
    return chosen.select(F.posexplode(data_list(F.col("body"), columns)).alias("record_index", "r")).select("record_index", "r.*")
