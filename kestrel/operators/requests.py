"""Chat requests: routing, forecast snapshots, change labels and replies.

Requests are ``(seq, ts, chat_id, content)``; a repeated delivery repeats a
``seq`` with an identical row. ``routes`` lists the known texts, each a
``question`` (with ``city``, ``lookup_city``, ``metric`` and
``horizon_days``) or ``help``. ``forecasts`` holds snapshots ``(city,
issued_at, slots)`` with one slot per 3 hours after ``issued_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import WHITE_SPACE, counters_to_json, number_text
from kestrel.operators.ordering import dense_rank, order_span, running
from kestrel.session import materialize
from kestrel.sources.tables import broadcast_if_small

ROUTE_COLUMNS = ["kind", "city", "lookup_city", "metric", "horizon_days"]
METRICS = ("forecast", "wind")
HORIZONS = (1, 2)
SLOTS_PER_DAY = 8
SLOT_MICROS = 3 * 3_600_000_000


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq``; repeated deliveries are identical, so any copy will do."""
    return requests.dropDuplicates(["seq"])


def route_requests(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Classify each request by exact text match; no match (NULL too) is ``unknown``.

    The route table is a small fixed list; it is broadcast after its size is
    checked.
    """
    table = broadcast_if_small(routes.select("content", *ROUTE_COLUMNS))
    routed = requests.join(table, "content", "left")
    return routed.withColumn("kind", F.coalesce("kind", F.lit("unknown")))


def snapshots(forecasts: DataFrame) -> DataFrame:
    """Forecast snapshots with stored duplicates removed."""
    return forecasts.dropDuplicates(["city", "issued_at"])


def snapshot_as_of(questions: DataFrame, snaps: DataFrame, city: str = "lookup_city",
                   ts: str = "ts") -> DataFrame:
    """Adds ``issued_at``: the latest snapshot of the row's city issued at or before ``ts``.

    The snapshot times and the requests are unioned per city and a running
    maximum of ``issued_at`` is taken in time order (a snapshot sorts before
    a request at the same instant). This is an exact as-of join computed by
    the skew-safe prefix scan, so a city with most of the traffic, or a burst at
    one moment, is still spread over many tasks and no range join is needed.
    """
    marks = snaps.select(F.col("city").alias(city), F.col("issued_at").alias("__t"),
                         F.lit(0).alias("__kind"), F.col("issued_at").alias("__issued"))
    rows = questions.select("*", F.col(ts).alias("__t"), F.lit(1).alias("__kind"),
                            F.lit(None).cast("timestamp").alias("__issued"))
    both = rows.unionByName(marks, allowMissingColumns=True)
    scanned = running(both, [city], ["__t", "__kind", "seq"],
                      {"issued_at": ("max", F.col("__issued"))}, None)
    return scanned.filter(F.col("__kind") == 1).drop("__t", "__kind", "__issued")


def _slot_value(slot: Column, metric: Column) -> Column:
    description = F.get(slot.getField("weather"), 0).getField("description")
    speed = number_text(slot.getField("wind").getField("speed"))
    return F.when(metric == "forecast", description).when(metric == "wind", speed)


def slot_values(snaps: DataFrame) -> DataFrame:
    """Per snapshot, metric and horizon: the value at slot ``8 * horizon_days``."""
    combos = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(h).alias("horizon_days"))
                       for m in METRICS for h in HORIZONS])
    exploded = snaps.select("city", "issued_at", "slots", F.explode(combos).alias("__c"))
    slot = F.get(F.col("slots"), F.col("__c.horizon_days") * F.lit(SLOTS_PER_DAY))
    return exploded.select("city", "issued_at", F.col("__c.metric").alias("metric"),
                           F.col("__c.horizon_days").alias("horizon_days"),
                           _slot_value(slot, F.col("__c.metric")).alias("value"))


def flatten_slots(snaps: DataFrame) -> DataFrame:
    """One row per slot of each snapshot with its first description and wind speed."""
    exploded = snaps.select("city", "issued_at", F.posexplode("slots").alias("slot", "__s"))
    weather = F.col("__s.weather")
    return exploded.select(
        "city", "issued_at", F.col("slot").cast("int").alias("slot"),
        (F.col("issued_at") + F.make_interval(hours=F.col("slot") * 3)).alias("slot_start"),
        F.get(weather, 0).getField("description").alias("description"),
        F.coalesce(F.size(weather), F.lit(0)).cast("int").alias("weather_count"),
        F.col("__s.wind.speed").alias("wind_speed"))


def answer_values(routed: DataFrame, snaps: DataFrame) -> DataFrame:
    """Routed rows with the snapshot in force and the asked value.

    The value is that of slot ``8 * horizon_days``, for any number of days.
    Only questions have a lookup city, so other rows find no snapshot and
    keep a NULL value.
    """
    with_snap = snapshot_as_of(routed, snaps.select("city", "issued_at"))
    slots = snaps.select(F.col("city").alias("lookup_city"), "issued_at", "slots")
    asked = F.get(F.col("slots"), F.col("horizon_days") * F.lit(SLOTS_PER_DAY))
    return (with_snap.join(slots, ["lookup_city", "issued_at"], "left")
            .withColumn("value", _slot_value(asked, F.col("metric"))).drop("slots"))


def label_changes(rows: DataFrame, span: float | None = None) -> DataFrame:
    """``first``, ``same`` or ``changed`` against the previous answer (by seq) to
    the same city, metric and horizon, across all chats.

    Rows with a NULL ``value`` (unanswered) take no part and get a NULL label.
    """
    if span is None:
        span = order_span(rows, "seq")
    answered = F.col("value").isNotNull()
    prev = running(rows, ["city", "metric", "horizon_days"], ["seq"],
                   {"__prev": ("max", F.when(answered, F.struct("seq", "value")))}, span,
                   exclusive=True)
    change = (F.when(~answered, F.lit(None).cast("string"))
              .when(F.col("__prev").isNull(), F.lit("first"))
              .when(F.col("__prev.value") == F.col("value"), F.lit("same"))
              .otherwise(F.lit("changed")))
    return prev.withColumn("change", change).drop("__prev")


def render_reply(status: Column, city: Column, metric: Column, horizon: Column,
                 value: Column, change: Column) -> Column:
    """The reply text of a request."""
    days = F.when(horizon == 1, F.lit("tomorrow")).otherwise(F.lit("the day after tomorrow"))
    suffix = (F.when(change == "same", F.lit(" (no change since the last answer)"))
              .when(change == "changed", F.lit(" (changed since the last answer)"))
              .otherwise(F.lit("")))
    answer = (F.when(metric == "wind",
                     F.concat(F.lit("Wind speed in "), city, F.lit(" "), days, F.lit(": "),
                              value, F.lit(" m/s")))
              .otherwise(F.concat(F.lit("Weather in "), city, F.lit(" "), days, F.lit(": "),
                                  value)))
    return (F.when(status == "answered", F.concat(answer, suffix))
            .when(status == "unavailable",
                  F.concat(F.lit("No forecast is available for "),
                           F.coalesce(city, F.lit("that city")), F.lit(" at the moment.")))
            .when(status == "help",
                  F.lit("Ask for the weather or the wind in a city, for tomorrow or the "
                        "day after tomorrow."))
            .otherwise(F.lit("Sorry, I did not understand that request.")))


REPLY_COLUMNS = ["seq", "chat_id", "kind", "status", "city", "metric", "horizon_days",
                 "value", "change", "reply"]


def merge_replies(*branches: DataFrame) -> DataFrame:
    """Bag union of reply branches by column name; nothing is deduplicated."""
    merged = branches[0]
    for branch in branches[1:]:
        merged = merged.unionByName(branch)
    return merged


def with_status_and_reply(labelled: DataFrame) -> DataFrame:
    """Adds ``status`` and ``reply`` to routed, valued and labelled rows."""
    status = (F.when(F.col("kind") == "question",
                     F.when(F.col("value").isNotNull(), F.lit("answered"))
                     .otherwise(F.lit("unavailable")))
              .otherwise(F.col("kind")))
    with_status = labelled.withColumn("status", status)
    reply = render_reply(F.col("status"), F.col("city"), F.col("metric"), F.col("horizon_days"),
                         F.col("value"), F.col("change"))
    return with_status.withColumn("reply", reply).select(*REPLY_COLUMNS)


def labelled_requests(requests: DataFrame, routes: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Every distinct request, routed, with the value asked for and its change label.

    One chain over all requests: help and unknown rows carry no lookup city,
    so they find no snapshot and take no part in the change labels.
    """
    routed = route_requests(distinct_requests(requests), routes)
    valued = answer_values(routed, snapshots(forecasts))
    return label_changes(valued, order_span(requests, "seq"))


def usage_per_minute(answered: DataFrame, all_requests: DataFrame, every_s: int = 60) -> DataFrame:
    """Answered ``forecast`` and ``wind`` counts per epoch-aligned minute.

    Every minute from the first to the last request is present; idle ones
    are zeros. The calendar is a ``spark.range`` between two scalar bounds.
    """
    spark = answered.sparkSession
    minute = F.floor(F.unix_micros("ts") / F.lit(every_s * 1_000_000))
    bounds = all_requests.select(F.min(minute).alias("lo"), F.max(minute).alias("hi")).first()
    counts = (answered.groupBy(minute.alias("m"))
              .agg(F.count(F.when(F.col("metric") == "forecast", F.lit(1))).alias("forecast"),
                   F.count(F.when(F.col("metric") == "wind", F.lit(1))).alias("wind")))
    if bounds is None or bounds["lo"] is None:
        calendar = spark.range(0).withColumnRenamed("id", "m")
    else:
        calendar = spark.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "m")
    joined = calendar.join(counts, "m", "left")
    forecast = F.coalesce("forecast", F.lit(0)).cast("bigint")
    wind = F.coalesce("wind", F.lit(0)).cast("bigint")
    return joined.select(
        F.timestamp_seconds(F.col("m") * F.lit(every_s)).alias("window_start"),
        forecast.alias("forecast"), wind.alias("wind"),
        counters_to_json(forecast=forecast, wind=wind).alias("counters_json"))


def last_answers(labelled: DataFrame) -> DataFrame:
    """Per question: last value and seq, number of answers and of changes."""
    return (labelled.groupBy("city", "metric", "horizon_days")
            .agg(F.max_by("value", "seq").alias("last_value"), F.max("seq").alias("last_seq"),
                 F.count(F.lit(1)).alias("answers"),
                 F.count(F.when(F.col("change") == "changed", F.lit(1))).alias("changes")))


def unknown_texts(routed: DataFrame) -> DataFrame:
    """Texts that matched nothing: request and chat counts and first time."""
    return (routed.filter(F.col("kind") == "unknown").groupBy("content")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("chat_id").alias("chats"),
                 F.min("ts").alias("first_ts")))


def chat_sessions(routed: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Each chat's requests in sessions; a pause of ``gap_s`` seconds or more starts a new one.

    ``gave_up`` marks sessions whose last request matched no known text.
    """
    order = ["ts", "seq"]
    before = running(routed, ["chat_id"], order, {"__before": ("max", F.col("ts"))}, None, exclusive=True)
    pause = F.unix_micros("ts") - F.unix_micros("__before")
    starts = materialize(before.withColumn(
        "__start", F.when(F.col("__before").isNull() | (pause >= gap_s * 1_000_000), F.lit(1))))
    numbered = running(starts, ["chat_id"], order, {"__session": ("count", F.col("__start"))}, None)
    unknown = F.col("kind") == "unknown"
    return (numbered.groupBy("chat_id", "__session")
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
                 F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("kind") == "question", F.lit(1))).alias("questions"),
                 F.count(F.when(unknown, F.lit(1))).alias("unknown"),
                 F.max_by(unknown, F.struct(*order)).alias("gave_up"))
            .drop("__session"))


def answer_periods(routes: DataFrame, snaps: DataFrame) -> DataFrame:
    """Per question, from when to when each answer was in force; the last period has no end.

    ``routes`` has only questions. Missing values are an answer like any other.
    """
    asked = F.get(F.col("slots"), F.col("horizon_days") * F.lit(SLOTS_PER_DAY))
    known = broadcast_if_small(routes.select("content", "lookup_city", "metric", "horizon_days"))
    answers = materialize(snaps.withColumnRenamed("city", "lookup_city").join(known, "lookup_city").select(
        "content", F.col("issued_at").alias("valid_from"), _slot_value(asked, F.col("metric")).alias("answer")))
    span = order_span(answers, "valid_from")
    before = running(answers, ["content"], ["valid_from"],
                     {"__before": ("max", F.struct("valid_from", "answer"))}, span, exclusive=True)
    first = F.col("__before").isNull() | ~F.col("__before.answer").eqNullSafe(F.col("answer"))
    starts = materialize(before.filter(first).drop("__before"))
    numbered = materialize(dense_rank(starts, ["content"], ["valid_from"], span, "__n"))
    ends = numbered.select("content", (F.col("__n") - 1).alias("__n"), F.col("valid_from").alias("valid_to"))
    return numbered.join(ends, ["content", "__n"], "left").select("content", "valid_from", "valid_to", "answer")


def answer_history(requests: DataFrame, routes: DataFrame, snaps: DataFrame) -> DataFrame:
    """The periods of every question's answer, with the requests and chats that each reached.

    ``requests`` has one row per ``seq`` and ``snaps`` one per city and time of issue.
    """
    questions = routes.filter(F.col("kind") == "question")
    periods = materialize(answer_periods(questions, snaps))
    asked = requests.join(broadcast_if_small(questions.select("content")), "content", "left_semi")
    reached = snapshot_as_of(asked, periods.select(F.col("content").alias("city"),
                                                   F.col("valid_from").alias("issued_at")), city="content")
    counts = reached.groupBy("content", F.col("issued_at").alias("valid_from")).agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("chat_id").alias("chats"))
    return periods.join(counts, ["content", "valid_from"], "left").fillna(0, ["requests", "chats"])


def _reduced(text: str) -> Column:
    return F.lower(F.regexp_replace(text, f"[{WHITE_SPACE}?\uff1f]+", ""))


def suggest_routes(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """The known text that an unmatched request meant.

    Case, white space and question marks are ignored. A request that could
    mean several known texts, or none, gets no row.
    """
    known = routes.select(F.col("content").alias("__known"), _reduced("content").alias("__r"))
    single = (known.groupBy("__r").agg(F.count(F.lit(1)).alias("__n"),
                                       F.min("__known").alias("suggestion"))
              .filter("__n = 1 AND __r <> ''"))
    unmatched = requests.filter(F.col("content").isNotNull()).join(
        routes.select("content"), "content", "left_anti")
    return (unmatched.withColumn("__r", _reduced("content")).join(single, "__r")
            .select("seq", "chat_id", "content", "suggestion"))


def revised_answers(valued: DataFrame, snaps: DataFrame) -> DataFrame:
    """Answers that differ from the last forecast made for the moment they were about.

    The last forecast is looked up once per snapshot told, metric and horizon,
    not once per answer.
    """
    asked = ["lookup_city", "told_at", "metric", "horizon_days"]
    told = valued.filter(F.col("value").isNotNull()).withColumnRenamed("issued_at", "told_at")
    moments = told.select(*asked).distinct().select(
        "*", F.lit(0).alias("seq"),
        (F.col("told_at") + F.make_interval(days=F.lit(0), hours=24 * F.col("horizon_days"))).alias("ts"))
    final = snapshot_as_of(moments, snaps.select("city", "issued_at")).join(
        snaps.select(F.col("city").alias("lookup_city"), "issued_at", "slots"),
        ["lookup_city", "issued_at"])
    slot = F.floor((F.unix_micros("ts") - F.unix_micros("issued_at")) / F.lit(SLOT_MICROS)).cast("int")
    final = final.select(*asked, _slot_value(F.get("slots", slot), F.col("metric")).alias("final_value"))
    return (told.join(final, asked).filter(F.col("value") != F.col("final_value"))
            .select("seq", "chat_id", "city", "metric", "horizon_days",
                    F.col("value").alias("told_value"), "final_value"))
