"""Mail-campaign clicks: what was clicked, counted once for each reader and target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLICKS = ("open_qrcode", "click_text_link", "click_image_link")


def classify_clicks(events: DataFrame, survey_pattern: str, order: str = "event_id") -> DataFrame:
    """``(order, campaign_id, email, kind, target, clicked_on)``: first clicks on links and QR codes.

    ``events`` has campaign_id, email, status, metadata (JSON text with the clicked ``target``) and
    create_date (text).  A click is of kind ``survey`` where its target matches ``survey_pattern``, else
    ``link``.  Events of other kinds, without a target or without a valid date are no clicks; of the rest
    the smallest ``order`` stays for each campaign, e-mail, kind and target.
    """
    target = F.get_json_object("metadata", "$.target")
    clicks = events.where(F.col("status").isin(*CLICKS)).select(
        order, "campaign_id", "email", F.when(F.regexp_like(target, F.lit(survey_pattern)), "survey").otherwise("link").alias("kind"),
        target.alias("target"), F.to_date(F.try_to_timestamp("create_date", F.lit("yyyy-MM-dd"))).alias("clicked_on"))
    first = (clicks.where("target is not null and clicked_on is not null").groupBy("campaign_id", "email", "kind", "target")
             .agg(F.min(F.struct(order, "clicked_on")).alias("first")))
    return first.select(f"first.{order}", "campaign_id", "email", "kind", "target", "first.clicked_on")
