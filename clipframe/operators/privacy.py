"""Masked exports of personal data.

Masking shapes an export; it is not access control.  ``unmask`` stands for a
caller allowed to see clear values.  Filters on a masked column run on clear
values only for such callers; everyone else filters on the masked text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipframe.functions.masks import mask_all, mask_hash, mask_inner, mask_replace, redact_email_domain

CARD_MASK = "**** **** **** 1234"


def masked_users(users: DataFrame, unmask: bool = False,
                 where: Callable[[Column], Column] | None = None) -> DataFrame:
    """Users with the email inner-masked (unless ``unmask``), plus the
    domain-redacted and hashed email.  ``where`` filters on the email as the
    caller sees it: clear text only for callers allowed to unmask."""
    email = F.col("email")
    shown = email if unmask else mask_inner(email, 1, 1)
    out = users.select(
        "userid", shown.alias("email"), redact_email_domain(email).alias("email_redacted"),
        mask_hash(email).alias("email_hash"), "firstname", "lastname", "account_status",
    )
    if where is not None:
        out = out.filter(where(F.col("email")))
    return out


def masked_payments(payments: DataFrame, unmask: bool = False) -> DataFrame:
    card = F.col("card_number") if unmask else mask_replace("card_number", CARD_MASK)
    return payments.select("userid", "payment_id", card.alias("card_number"), "card_expiry", "billing_address")


def masked_flags(flags: DataFrame, unmask: bool = False) -> DataFrame:
    reason = F.col("flagged_reason") if unmask else mask_all("flagged_reason")
    return flags.select("contentid", "flagid", "content_type", "status", reason.alias("flagged_reason"),
                        "reviewer", "review_date")
