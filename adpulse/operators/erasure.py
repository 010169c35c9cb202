"""Erasing what is stored about given users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.operators import decode
from adpulse.sources import tables
from adpulse.sources.scratch import stored

DECODERS = {tables.IMPRESSION_MESSAGES: decode.decode_impressions, tables.CLICK_MESSAGES: decode.decode_clicks,
            tables.JOINED_CLICK_MESSAGES: decode.decode_joined}
KEYED_BY_IMPRESSION = (tables.IMPRESSION_MESSAGES, tables.CLICK_MESSAGES)


def busiest_user(rows: DataFrame) -> DataFrame:
    """The userId on most rows, ties to the smallest; no row if all are null."""
    per = rows.where("userId IS NOT NULL").groupBy("userId").count()
    return per.orderBy(F.desc("count"), "userId").limit(1).select("userId")


def _same_impression(imp_id: Column) -> Column:
    """An impId without the differences that producers introduce: ASCII case
    and surrounding spaces."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(imp_id), upper, upper.lower())


class Erasure:
    """Finds and removes the rows of ``users`` in a folder's stored tables.

    ``stores`` maps table names (three message logs, landed joined clicks) to
    their rows. A row goes if it names a user, in its fields or anywhere in its
    raw value between double quotes, or if it carries an impId that such a row
    of any table carries: clicks name no user, but their impression does. The
    list of users is that of one run's requests and stays small; everything
    found through it is joined, never collected.
    """

    def __init__(self, stores: dict[str, DataFrame], users: list[str]):
        self.users = F.array(*map(F.lit, users)).cast("array<string>")
        marked = {name: self._marked(name, rows) for name, rows in stores.items()}
        owners = None
        for rows in marked.values():
            own = rows.where(F.size("named") > 0).select(F.explode("named").alias("userId"), "imp_ids")
            own = own.select("userId", F.explode("imp_ids").alias("imp_id")).where("imp_id IS NOT NULL").distinct()
            owners = own if owners is None else owners.union(own)
        per_id = stored(owners.groupBy("imp_id").agg(F.collect_set("userId").alias("owners")), "erased-impressions")
        self.rows = {name: self._owned(rows, per_id) for name, rows in marked.items()}

    def _marked(self, name: str, rows: DataFrame) -> DataFrame:
        """``row`` (the row as stored), the users it names and its impIds."""
        whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
        if name not in DECODERS:
            named = F.filter(self.users, lambda u: u == F.col("userId"))
            return rows.select(whole, named.alias("named"), F.array(_same_impression(F.col("impId"))).alias("imp_ids"))
        decoded = DECODERS[name](rows.select("*", whole), keep=["row"])
        user = F.col("userId") if "userId" in decoded.columns else F.lit(None).cast("string")
        quote = F.encode(F.lit('"'), "UTF-8")
        named = F.filter(self.users, lambda u: (u == user) | F.contains(
            F.col("row.value"), F.concat(quote, F.encode(u, "UTF-8"), quote)))
        ids = [F.col("impId")]
        if name in KEYED_BY_IMPRESSION:
            ids.append(F.col("row.key").cast("string"))
        return decoded.select("row", named.alias("named"), F.array(*map(_same_impression, ids)).alias("imp_ids"))

    @staticmethod
    def _owned(rows: DataFrame, per_id: DataFrame) -> DataFrame:
        """``row`` and the users it belongs to."""
        none = F.array().cast("array<string>")
        found = [F.col("named")]
        for n in range(2):
            ids = per_id.select(F.col("imp_id").alias(f"id{n}"), F.col("owners").alias(f"owners{n}"))
            rows = rows.join(ids, F.get("imp_ids", F.lit(n)) == F.col(f"id{n}"), "left")
            found.append(F.coalesce(f"owners{n}", none))
        return rows.select("row", F.array_distinct(F.flatten(F.array(*found))).alias("users"))

    def found(self) -> DataFrame:
        """userId, source and records: how many records each table holds of
        each user, 0 included. Copies of one message count once."""
        counts = None
        for name, rows in self.rows.items():
            own = rows.where(F.size("users") > 0).select(F.explode("users").alias("userId"), "row")
            if name in DECODERS:
                own = own.select("userId", "row.topic", "row.partition", "row.offset").distinct()
            per = own.groupBy("userId").agg(F.count(F.lit(1)).alias("n")).select("userId", F.lit(name).alias("source"), "n")
            counts = per if counts is None else counts.union(per)
        one = next(iter(self.rows.values())).sparkSession.range(1)
        every = one.select(F.explode(self.users).alias("userId")).distinct().select(
            "userId", F.explode(F.array(*map(F.lit, self.rows))).alias("source"))
        return every.join(counts, ["userId", "source"], "left").select(
            "userId", "source", F.coalesce("n", F.lit(0)).cast("long").alias("records"))

    def remaining(self, name: str) -> DataFrame:
        """The table's other rows, unchanged."""
        return self.rows[name].where(F.size("users") == 0).select("row.*")
