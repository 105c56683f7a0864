"""Votes lost to their spelling.

The service compares actions and candidate ids exactly, so ``vote``, ``VOTE `` or a
full-width ``Ｃ01`` cost a sender their ballot.  Read leniently, such texts still
say what was meant: without separators and control or format characters, in
one Unicode form, and with ASCII letters in upper case.
"""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ballotline.operators.commands import VOTE

IGNORED_CATEGORIES = ("Z", "Cc", "Cf")


def plain_form(text: str | None) -> str | None:
    """Compatibility form (NFKC) without separators, control and format characters."""
    if text is None:
        return None
    normal = unicodedata.normalize("NFKC", text)
    return "".join(c for c in normal if not unicodedata.category(c).startswith(IGNORED_CATEGORIES))


@F.pandas_udf(StringType())
def plain_forms(texts: pd.Series) -> pd.Series:
    return texts.astype(object).where(texts.notna(), None).map(plain_form, na_action="ignore")


def lenient(text: Column) -> Column:
    """A text as it is read leniently.  Only texts beyond ASCII, which are rare, leave the JVM."""
    other = text.rlike(r"[^\x00-\x7F]")
    plain = F.when(other, plain_forms(F.when(other, text))).otherwise(F.regexp_replace(text, r"[\x00-\x20\x7F]", ""))
    return F.translate(plain, string.ascii_lowercase, string.ascii_uppercase)


def misspelt_votes(parsed: DataFrame, ballots: DataFrame, roster: DataFrame) -> DataFrame:
    """Senders without a ballot who meant to vote, and for whom.

    ``parsed`` has the parsed commands.  One row per sender, from the first command that,
    read leniently, is a vote for exactly one candidate of the roster: ``user``,
    ``seq``, ``action`` and ``candidate_id`` as sent, and ``meant_id``.
    """
    ids = roster.select("id", lenient(F.col("id")).alias("_read_id")).groupBy("_read_id").agg(
        F.min("id").alias("meant_id"), F.count(F.lit(1)).alias("_ids")
    )
    texts = parsed.where(
        "user is not null and reason is null and action_type = 'string' and candidate_id_type = 'string'"
    ).select(
        "user", "seq", "action", "candidate_id",
        lenient(F.col("action")).alias("_read_action"), lenient(F.col("candidate_id")).alias("_read_id"),
    )
    meant = texts.where(F.col("_read_action") == VOTE).join(ids.where("_ids = 1"), "_read_id")
    first = meant.groupBy("user").agg(F.min(F.struct("seq", "action", "candidate_id", "meant_id")).alias("_first"))
    return first.join(ballots.select("user"), "user", "left_anti").select("user", "_first.*")
