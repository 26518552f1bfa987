"""A ledger of the sales deliveries merged into the cleaned sales table.

A delivery is recognised by its content, whatever its file is called and in whichever
order its rows come, so one that arrives twice is merged once.  Waiting
deliveries are merged together, with the result of merging them in order of arrival.

The ledger also keeps every version of each sale that a delivery has touched, the rows
of before it included.  That makes a faulty delivery revocable, also after later ones: its
sales go back to the newest version that another delivery or the first table gave them.

A ledger folder holds

- ``entries``: what happened to each delivery, in order (``merged``, ``withdrawn``);
- ``versions``: accepted rows by ``Delivery``, and as delivery 0 those of before;
- ``runs``: staging, journal and quarantine of each merge; rows in quarantine name their delivery.

Every step is repeatable.  A run that stopped is finished by the next one with the same
deliveries.  One run at a time may write.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.silver import STG_SALES_COLUMNS
from tillroll.session import saved
from tillroll.sources.merge import clean_batch, merge_batch, newest, read_table, replace_keys, rows_with_keys, split_conflicts
from tillroll.sources.sinks import append_sink, overwrite_sink
from tillroll.sources.tables import path_exists

ENTRY = "Entry bigint, Delivery bigint, Content string, Name string, Action string"


def content_digest(rows: DataFrame) -> str:
    """A digest of a table's rows that their order doesn't change: their number and two
    sums of independent hashes, which every task adds up for its own rows."""
    columns = [F.col(c) for c in sorted(rows.columns)]
    hashes = F.xxhash64(*columns), F.xxhash64(F.lit("second"), *columns)
    found = rows.agg(F.count(F.lit(1)), *[F.sum(h.cast(T.DecimalType(38, 0))) for h in hashes]).first()
    return hashlib.sha256(repr(tuple(map(str, found))).encode()).hexdigest()


class SalesLedger:
    """The deliveries of the cleaned sales table at ``target``, recorded under ``folder``."""

    def __init__(self, spark: SparkSession, target: str, folder: str):
        self.spark, self.target, self.folder = spark, target, folder

    def entries(self) -> DataFrame:
        """One row per action on a delivery."""
        if not path_exists(self.spark, f"{self.folder}/entries"):
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).parquet(f"{self.folder}/entries")

    def _in_force(self) -> tuple[dict[str, int], int, int]:
        """Merged and not withdrawn deliveries by content, and the last numbers given."""
        rows = sorted(self.entries().collect(), key=lambda r: r.Entry)
        state = {}
        for r in rows:
            if r.Action == "merged":
                state[r.Content] = r.Delivery
            else:
                state.pop(r.Content, None)
        return state, max((r.Delivery for r in rows), default=0), max((r.Entry for r in rows), default=0)

    def _record(self, rows: list[tuple]) -> None:
        append_sink(self.spark.createDataFrame(rows, ENTRY).coalesce(1), f"{self.folder}/entries")

    def _versions(self) -> DataFrame | None:
        """Kept versions of all recorded merges."""
        done = [r.Delivery for r in self.entries().where("Action = 'merged'").select("Delivery").collect()]
        if not done:
            return None
        # What a stopped run wrote lies in a folder of its own that no entry names yet.
        return self.spark.read.parquet(f"{self.folder}/versions").where(F.col("Run").isin(done)).drop("Run")

    def merge(self, deliveries: list[tuple[str, DataFrame]], stop_after_days: int | None = None) -> list[str]:
        """Merge waiting ``(name, rows)`` deliveries in this order and return the names of
        those that were new.  A delivery whose content was merged before changes nothing."""
        known, last, entry = self._in_force()
        new = []
        for name, rows in deliveries:
            content = content_digest(rows)
            if content not in known:
                known[content] = last = last + 1
                new.append((last, content, name, rows))
        if not new:
            return []
        waiting = None
        for number, _, _, rows in new:
            rows = rows.withColumn("Delivery", F.lit(number).cast("bigint"))
            waiting = rows if waiting is None else waiting.unionByName(rows)
        run = hashlib.sha256("".join(content for _, content, _, _ in new).encode()).hexdigest()[:16]
        self._keep_versions(waiting, new[-1][0])
        merge_batch(self.spark, self.target, waiting, f"{self.folder}/runs/{new[-1][0]}-{run}", stop_after_days)
        self._record([(entry + i, number, content, name, "merged") for i, (number, content, name, _) in enumerate(new, 1)])
        return [name for _, _, name, _ in new]

    def _keep_versions(self, waiting: DataFrame, run: int) -> None:
        """Save the accepted rows, and what the table holds of sales touched for the first time."""
        path = f"{self.folder}/versions/Run={run}"
        if path_exists(self.spark, path):  # a stopped run wrote it before it changed the table
            return
        accepted = saved(split_conflicts(saved(clean_batch(waiting), "batch"))[0], "accepted")
        keys = accepted.select("SalesID").distinct()
        earlier = self._versions()
        if earlier is not None:
            keys = keys.join(earlier.select("SalesID"), "SalesID", "left_anti")
        before = rows_with_keys(read_table(self.spark, self.target, accepted.drop("Delivery").schema), keys)
        overwrite_sink(accepted.unionByName(before.withColumn("Delivery", F.lit(0).cast("bigint"))), path)

    def withdraw(self, rows: DataFrame) -> bool:
        """Take the delivery with the content of ``rows`` back, as if it had never come.
        False if it isn't in force.  It may be merged anew later."""
        content = content_digest(rows)
        in_force, _, entry = self._in_force()
        if content not in in_force:
            return False
        number = in_force.pop(content)
        versions = self._versions()
        keys = versions.where(F.col("Delivery") == number).select("SalesID")
        stay = versions.where(F.col("Delivery").isin([0, *in_force.values()])).join(keys, "SalesID", "left_semi")
        restored = newest(stay).select(*STG_SALES_COLUMNS)
        replace_keys(self.spark, self.target, keys, restored, f"{self.folder}/runs/{number}-withdrawn-{entry + 1}")
        self._record([(entry + 1, number, content, None, "withdrawn")])
        return True
