"""Daily official exchange-rate payloads to rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotrade import schemas


def parsed_payload(body: Column | str = "body") -> Column:
    """The payload as ``array<struct<cc, txt, rate>>``; null unless it is a JSON array."""
    body = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(body, schemas.RATE_FEED_ELEMENT)
    return F.when(F.ltrim(body).startswith("["), parsed)


def is_usable(payload: Column) -> Column:
    """A payload that parsed and holds at least one element."""
    return payload.isNotNull() & (F.size(payload) > 0)


def flatten_rate_feed(payloads: DataFrame, date_col: str = "load_date") -> DataFrame:
    """One row per array element: ``currency_code, currency_name, rate, date``.

    The date is the load date stamped by the load, not the feed's own
    exchange date. Repeated elements give repeated rows. An already parsed
    ``payload`` column is used when present.
    """
    payload = F.col("payload") if "payload" in payloads.columns else parsed_payload("body")
    return (payloads.select(F.col(date_col).alias("date"), F.inline(payload))
            .select(F.col("cc").alias("currency_code"), F.col("txt").alias("currency_name"),
                    F.col("rate").cast("double").alias("rate"), "date"))


def usable_payloads(feed: DataFrame) -> DataFrame:
    """The payloads that can be loaded, parsed."""
    return (feed.select("feed_id", "load_date", "fetched_at", parsed_payload("body").alias("payload"))
            .filter(is_usable(F.col("payload"))))


def latest_usable_payloads(feed: DataFrame) -> DataFrame:
    """Per load date, the usable payload with the greatest ``(fetched_at, feed_id)``.

    The choice is a partial aggregate keyed by date (one small row per day)
    joined back on the unique ``feed_id``; no window holds a day's payloads.
    """
    usable = usable_payloads(feed)
    chosen = (usable.groupBy("load_date")
              .agg(F.max(F.struct("fetched_at", "feed_id"))["feed_id"].alias("feed_id")))
    return usable.join(chosen.select("feed_id"), "feed_id", "left_semi")


def unusable_payloads(feed: DataFrame) -> DataFrame:
    """Payloads that are not JSON arrays, or are empty: reported, never loaded."""
    p = parsed_payload("body")
    return (feed.withColumn("_p", p).filter(~is_usable(F.col("_p")))
            .select("feed_id", "load_date", "fetched_at",
                    F.when(F.col("_p").isNull(), "unparseable").otherwise("empty").alias("reason")))
