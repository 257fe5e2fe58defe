"""Merge-on-read tables for upserts that affect only a small fraction of the keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from twinledger.functions.columns import is_true
from twinledger.operators.sketches import build_key_prefilter
from twinledger.operators.skew import split_join
from twinledger.sources.database import Database, Transaction

REVISION = "_revision"
REMOVED = "_removed"
_BASE, _UPDATES = slice(1), slice(1, None)
# Compaction rewrites the base once the updates reach this fraction of its row count.
_REWRITE_RATIO = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as a base load plus update loads. Reads return the latest rows per key.

    An upsert writes only the changed rows. Every ``max_updates`` upserts, the updates are
    compacted into one load to keep reads cheap. Files are sorted by ``order_by``, so filters on
    those columns can skip most files.

    In a ``unique`` table, keys must be non-null and unique within each upsert. Otherwise there is
    a single key column, a key may have multiple rows, and rows with a null key are never replaced.
    With ``remembers_removals``, tombstones are retained and can be read using ``with_removed``.
    """

    database: Database
    name: str
    keys: Sequence[str]
    order_by: Sequence[str] = ()
    max_updates: int = 32
    unique: bool = True
    remembers_removals: bool = False

    def exists(self) -> bool:
        return self.database.has(self.name)

    def read(
        self, within: Column | None = None, with_removed: bool = False
    ) -> DataFrame:
        """Return the current rows, optionally filtered by ``within``.

        ``within`` is pushed down to the scan of every load, so it must be monotonic: once true
        for a key, it must stay true for all later revisions of that key.
        """
        # Use one snapshot for both scans to isolate them from concurrent commits.
        snapshot = self.database.snapshot()
        df = _apply_optional_filter(snapshot.read(self.name, _BASE), within)
        if update_count := len(snapshot.locations(self.name)[_UPDATES]):
            updates_df = _apply_optional_filter(
                snapshot.read(self.name, _UPDATES), within
            )
            df = self._overlay(df, updates_df, may_repeat=update_count > 1)
        return _to_user_view(df, with_removed)

    def read_for(
        self,
        keys_df: DataFrame,
        within: Column | None = None,
        with_removed: bool = False,
    ) -> DataFrame:
        """Like :meth:`read`, but prefiltered to the keys in ``keys_df``.

        Very large key sets may yield a few false positives. The prefilter is applied during the
        scan, so joining a batch to the result never shuffles the rest of the table.
        """
        snapshot = self.database.snapshot()
        df = build_key_prefilter(keys_df)(
            _apply_optional_filter(snapshot.read(self.name), within)
        )
        has_updates = snapshot.locations(self.name)[_UPDATES]
        return _to_user_view(self._latest(df) if has_updates else df, with_removed)

    def upsert(
        self,
        transaction: Transaction,
        df: DataFrame,
        remove_where: Column | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by key, writing rows that match ``remove_where`` as tombstones.

        Returns ``df`` read back from storage, so it can be reused without recomputation.
        """
        previous_entry = transaction.tables.get(self.name)
        revision = self._load_count()
        is_removed = lit(False) if remove_where is None else remove_where
        versioned_df = df.withColumns({REVISION: lit(revision), REMOVED: is_removed})
        stored_df = transaction.append(self.name, versioned_df, order_by=self.order_by)
        if previous_entry and stored_df.isEmpty():
            transaction.tables[self.name] = dict(previous_entry)
        elif revision >= self.max_updates:
            self._compact(transaction)
        transaction.tables[self.name]["keyed"] = {
            "keys": list(self.keys),
            "unique": self.unique,
        }
        return stored_df.select(*df.columns)

    def _load_count(self) -> int:
        return len(self.database.locations(self.name)) if self.exists() else 0

    def _overlay(
        self, base_df: DataFrame, updates_df: DataFrame, may_repeat: bool = True
    ) -> DataFrame:
        if not self.unique:
            return self._undisplaced(base_df.unionByName(updates_df), updates_df)
        latest_df = self._latest(updates_df) if may_repeat else updates_df
        return latest_df.unionByName(
            base_df.join(updates_df, [*self.keys], "left_anti")
        )

    def _latest(self, updates_df: DataFrame) -> DataFrame:
        if not self.unique:
            return self._undisplaced(updates_df, updates_df)
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc(REVISION))
        )
        return (
            updates_df.withColumn("_age", row_num).filter(col("_age") == 1).drop("_age")
        )

    def _undisplaced(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        (key,) = self.keys
        max_revision_df = updates_df.groupBy(key).agg(F.max(REVISION).alias("_newest"))
        joined_df = split_join(df, max_revision_df, key, "left")
        return joined_df.filter(~is_true(col("_newest") > col(REVISION))).select(
            *df.columns
        )

    def _compact(self, transaction: Transaction) -> None:
        base_df, updates_df = (
            transaction.read(self.name, loads) for loads in (_BASE, _UPDATES)
        )
        if updates_df.count() < _REWRITE_RATIO * base_df.count():
            compacted_df = self._latest(updates_df).withColumn(REVISION, lit(1))
            transaction.append(
                self.name, compacted_df, keep=_BASE, order_by=self.order_by
            )
        else:
            current_df = self._overlay(base_df, updates_df).filter(
                ~col(REMOVED) | self.remembers_removals
            )
            compacted_df = current_df.withColumn(REVISION, lit(0))
            transaction.replace(self.name, compacted_df, order_by=self.order_by)


def read_current_rows(database: Database, name: str) -> DataFrame:
    """Read any stored table, returning only the current rows if it is a keyed table."""
    key_config = database.snapshot().tables.get(name, {}).get("keyed")
    return (
        KeyedTable(database, name, **key_config).read()
        if key_config
        else database.read(name)
    )


def _apply_optional_filter(df: DataFrame, within: Column | None) -> DataFrame:
    return df if within is None else df.filter(within)


def _to_user_view(df: DataFrame, with_removed: bool) -> DataFrame:
    return (df if with_removed else df.filter(~col(REMOVED))).drop(REVISION, REMOVED)
