"""Rebuilding state and history from a change log.

Events of one id are ordered by the source log sequence number, then offset.
The deciding event per id is found with ``max_by`` (partial aggregation), and
walks over an id's events use the bucketed scans of ``ordered``, so one very
busy id does not turn into one very large task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdclake.functions.scalar import text_to_decimal
from cdclake.operators.envelopes import last_events
from cdclake.operators.ordered import ordered_scan, with_previous, with_running_sum
from cdclake.session import materialize, run_dir

# Width of the log-sequence ranges an id's events are cut into for ordered walks.
LSN_BUCKET = 1 << 24
ORDER = ["lsn", "offset", "partition"]
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def decoded_once(events: DataFrame) -> DataFrame:
    """The few columns a walk needs, written so that walking them several times decodes the topic once."""
    return materialize(events, f"{run_dir(events.sparkSession, 'decoded')}/events")


def _lsn_bucket() -> Column:
    return F.floor(F.col("lsn") / LSN_BUCKET)


def current_state(events: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row per id whose last event is not a delete, holding that event's
    after image as ``columns`` (name -> expression over ``after``), plus
    ``last_op`` and ``last_ts_ms``."""
    last = last_events(events)
    return last.filter(F.col("op") != "d").select(
        F.col("id").cast("bigint").alias("id"), *[expr.alias(name) for name, expr in columns.items()],
        F.col("op").alias("last_op"), F.col("ts_ms").alias("last_ts_ms"))


def product_columns(with_sku: bool = True) -> dict[str, Column]:
    cols = {"name": F.col("after.name"), "price": text_to_decimal(F.col("after.price"), 10, 2),
            "category": F.col("after.category")}
    if with_sku:
        cols["sku"] = F.col("after.sku")
    return cols


def upsert(table: DataFrame, events: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Merge a change log into a keyed table: an id whose last event is a delete
    is removed, any other last event replaces (or inserts) the row, ids without
    events keep their row.  Merging the same log again changes nothing."""
    last = last_events(events).select(
        F.col("id").cast("bigint").alias("id"), "op", *[expr.alias(f"__n_{n}") for n, expr in columns.items()])
    j = table.join(last, "id", "full_outer")
    return j.filter(F.col("op").isNull() | (F.col("op") != "d")).select(
        "id", *[F.when(F.col("op").isNotNull(), F.col(f"__n_{n}")).otherwise(F.col(n)).alias(n) for n in columns])


def price_history(events: DataFrame) -> DataFrame:
    """Validity intervals of each product's price.

    A version starts at an 'r', 'c' or 'u' event when no version is open or the
    price differs from the open version's (NULL equal to NULL); a 'd' ends the
    open version, as does the next version's first event.
    """
    ev = events.select("id", "op", "ts_ms", "lsn", "offset", "partition",
                       text_to_decimal(F.col("after.price"), 10, 2).alias("price"))
    ev = with_previous(decoded_once(ev), keys=["id"], order=ORDER, bucket=_lsn_bucket(), cols=["op", "price"])
    upsert_op = F.col("op").isin("r", "c", "u")
    open_before = F.col("prev_op").isin("r", "c", "u")
    starts = upsert_op & (~open_before | F.col("prev_op").isNull() | ~F.col("price").eqNullSafe(F.col("prev_price")))
    ends_open = (F.col("op") == "d") & open_before
    marks = ev.withColumn("__start", F.coalesce(starts, F.lit(False))) \
        .filter(F.col("__start") | F.coalesce(ends_open, F.lit(False)))
    marks = ordered_scan(marks, keys=["id"], order=ORDER, bucket=_lsn_bucket(), next=["ts_ms"],
                         sums={"version_no": F.col("__start").cast("int")})
    versions = marks.filter(F.col("__start"))
    return versions.select(
        "id", F.col("version_no").cast("int"), "price",
        F.timestamp_millis("ts_ms").alias("valid_from"),
        F.timestamp_millis("next_ts_ms").alias("valid_to"),
        F.col("next_ts_ms").isNull().alias("is_current"))


def email_changes(events: DataFrame) -> DataFrame:
    """Every change of a user's email between consecutive 'r'/'c'/'u' events."""
    ev = events.filter(F.col("op").isin("r", "c", "u")).select(
        "id", "ts_ms", "lsn", "offset", "partition", F.col("after.email").alias("email"))
    ev = with_previous(decoded_once(ev).withColumn("seen", F.lit(True)), keys=["id"], order=ORDER, bucket=_lsn_bucket(),
                       cols=["email", "seen"], prefix="old_")
    changed = ev.filter(F.col("old_seen").isNotNull() & ~F.col("email").eqNullSafe(F.col("old_email")))
    changed = with_running_sum(changed, keys=["id"], order=ORDER, bucket=_lsn_bucket(), value=F.lit(1),
                               out="change_no")
    return changed.select("id", F.col("change_no").cast("int"), F.col("old_email"), F.col("email").alias("new_email"),
                          F.timestamp_millis("ts_ms").alias("changed_at"))


def product_states_by_day(events: DataFrame) -> DataFrame:
    """``id, day, state``: the deciding event of each product among those of one UTC day (days since 1970)."""
    state = F.struct("seq", "op", text_to_decimal(F.col("after.price"), 10, 2).alias("price"), F.col("after.category").alias("category"))
    return events.where("ts_ms is not null").select("id", F.floor(F.col("ts_ms") / DAY_MS).cast("int").alias("day"), state.alias("state")) \
        .groupBy("id", "day").agg(F.max("state").alias("state"))


def daily_category_prices(states: DataFrame) -> DataFrame:
    """Products on sale at the end of each day, per category, from a written table of ``product_states_by_day``.

    A product has at most one row per day there, so its own rows are few.
    """
    last_day = F.lit(states.agg(F.max("day")).first()[0]).cast("int")
    own = Window.partitionBy("id").orderBy("day")
    # a late event of an earlier log position changes nothing, hence the maximum so far
    spans = states.select("day", F.max("state").over(own).alias("state"),
                          F.coalesce(F.lead("day").over(own) - 1, last_day).alias("until"))
    on_sale = spans.where("state.op <> 'd'").select(F.explode(F.sequence("day", "until")).alias("day"), "state.category", "state.price")
    return on_sale.groupBy("day", "category").agg(
        F.count(F.lit(1)).alias("products"), F.count("price").alias("priced"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.sum("price").cast("decimal(20,2)").alias("total_price")) \
        .withColumn("day", F.date_from_unix_date("day"))


def purchases_with_buyer(purchase_events: DataFrame, user_events: DataFrame) -> DataFrame:
    """Each created purchase with the buyer's state at that time: ``known``, ``deleted`` or ``unknown``.

    Both logs are walked together in time order, cut into hours, so a buyer with
    very many purchases is spread over tasks.
    """
    states = user_events.where("id is not null and ts_ms is not null").select(
        F.col("id").cast("bigint").alias("user_id"), "ts_ms", F.lit(False).alias("bought"),
        F.struct("seq", "op", F.col("after.name").alias("name"), F.col("after.email").alias("email")).alias("state"))
    bought = last_events(purchase_events.where("op = 'c'")).select(
        F.col("id").cast("bigint").alias("transaction_id"), F.col("after.user_id").cast("bigint").alias("user_id"),
        text_to_decimal(F.col("after.amount"), 15, 2).alias("amount"), F.col("after.currency").alias("currency"),
        "ts_ms", F.lit(True).alias("bought"))
    walked = ordered_scan(decoded_once(states.unionByName(bought, allowMissingColumns=True)), keys=["user_id"], order=["ts_ms", "bought"],
                          bucket=F.floor(F.col("ts_ms") / HOUR_MS), maxima={"then": F.col("state")})
    buyer = F.when(F.col("then").isNull(), "unknown").when(F.col("then.op") == "d", "deleted").otherwise("known")
    return walked.where("bought").withColumn("buyer", buyer).select(
        "transaction_id", "user_id", "amount", "currency", F.timestamp_millis("ts_ms").alias("purchased_at"), "buyer",
        *[F.when(F.col("buyer") == "known", F.col(f"then.{c}")).alias(name) for c, name in (("name", "user_name"), ("email", "email"))])


def reconcile(table: DataFrame, snapshot_events: DataFrame, columns: dict[str, tuple[str, Column]] | None = None
              ) -> DataFrame:
    """Ids whose snapshot image and stored row disagree, or exist on one side only.

    ``columns`` maps a stored column to (SQL type to compare as, expression over
    the snapshot's ``a`` image); by default the products columns.
    """
    columns = columns or {
        "name": ("string", F.col("a.name")),
        "price": ("decimal(10,2)", text_to_decimal(F.col("a.price"), 10, 2)),
        "category": ("string", F.col("a.category")),
    }
    snap = snapshot_events.filter(F.col("op") == "r").withColumn("id", F.col("after.id"))
    latest = snap.groupBy("id").agg(F.max_by(F.col("after"), F.struct("lsn", "offset", "partition")).alias("a")) \
        .select(F.col("id").cast("bigint").alias("id"), F.lit(True).alias("__topic"),
                *[expr.cast(kind).alias(f"t_{c}") for c, (kind, expr) in columns.items()])
    stored = table.select(F.col("id").cast("bigint").alias("id"), F.lit(True).alias("__table"),
                          *[F.col(c).cast(kind).alias(c) for c, (kind, _) in columns.items()])
    j = stored.join(latest, "id", "full_outer")
    same = None
    for c in columns:
        eq = F.col(c).eqNullSafe(F.col(f"t_{c}"))
        same = eq if same is None else same & eq
    status = F.when(F.col("__topic").isNull(), F.lit("missing_in_topic")) \
        .when(F.col("__table").isNull(), F.lit("missing_in_table")) \
        .when(~same, F.lit("different"))
    return j.select("id", status.alias("status")).filter(F.col("status").isNotNull())
