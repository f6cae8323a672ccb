"""Source table access with schema validation on first use."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from daybook.operators.skew import HotKeys, find_hot_keys, drop_null_key
from daybook.session import run_concurrently
from daybook.sources.schemas import LOADED_TABLES, REPORT_TABLES, conform_to_schema


def table_path(folder: str, table: str) -> str:
    """Return the path to `<table>.parquet`, which may be a single file or a folder."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


class Warehouse:
    """The source tables of one run. Each is opened once, so all steps see the same files."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        self.spark = spark
        self._open_table = open_table
        self._tables: dict[str, DataFrame] = {}
        self._hot_keys: dict[tuple[str, str], HotKeys] = {}
        self._probing = Lock()
        self._whole = self

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Warehouse:
        """Open a folder of Parquet tables, or return `source` if it is already a warehouse."""
        if isinstance(source, Warehouse):
            return source
        return cls(spark, lambda table: spark.read.parquet(table_path(source, table)))

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, name_overrides: Mapping[str, str] | None = None
    ) -> Warehouse:
        """Open catalog tables or views. `name_overrides` maps source names to catalog names."""
        return cls(
            spark, lambda table: spark.table((name_overrides or {}).get(table, table))
        )

    def table(self, name: str) -> DataFrame:
        """Return a source table conformed to its declared schema."""
        if name not in self._tables:
            self._tables[name] = conform_to_schema(name, self._open_table(name))
        return self._tables[name]

    def check(self, *names: str) -> Warehouse:
        """Open the given tables (default: `REPORT_TABLES`) to fail fast on schema errors."""
        unopened = [name for name in names or REPORT_TABLES if name not in self._tables]
        run_concurrently(self.spark, self.table, unopened)
        return self

    def hot_keys(self, table: str, column: str, with_null: bool = True) -> HotKeys:
        """Return a column's hot keys (values too frequent for one task), cached per run."""
        unfiltered = self._whole
        with unfiltered._probing:
            if (table, column) not in unfiltered._hot_keys:
                unfiltered._hot_keys[table, column] = find_hot_keys(
                    unfiltered.table(table), column
                )
        keys = unfiltered._hot_keys[table, column]
        return keys if with_null else drop_null_key(keys)

    def by_key(self, table: str, key: str) -> DataFrame:
        """Return rows with a non-null `key`, for steps whose grouping or join keys include it.

        Without hot keys, partial aggregation saves little, so repartition by `key` once and share
        that shuffle across the steps. With hot keys, each step pre-aggregates and shuffles itself.
        """
        df = self.table(table).filter(isnotnull(key))
        return df if self.hot_keys(table, key, with_null=False) else df.repartition(key)

    def narrowed(self, **filtered_tables: DataFrame) -> Warehouse:
        """Return a view of this warehouse with some tables replaced by subsets of their rows."""
        view = Warehouse(self.spark, self.table)
        view._tables.update(filtered_tables)
        view._whole = self._whole
        return view

    def loaded_before(self, day: date) -> Warehouse:
        """Return the warehouse as of the start of `day`. Only `LOADED_TABLES` are filtered."""
        self.check()
        is_earlier = ~loaded_since(day)
        return self.narrowed(
            **{name: self.table(name).filter(is_earlier) for name in LOADED_TABLES}
        )

    @property
    def web_sessions(self) -> DataFrame:
        return self.table("web_sessions")

    @property
    def session_channels(self) -> DataFrame:
        return self.table("session_channels")

    @property
    def signups(self) -> DataFrame:
        return self.table("signups")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @property
    def transactions(self) -> DataFrame:
        return self.table("subscription_transactions")

    @property
    def channels(self) -> DataFrame:
        return self.table("channels")

    @property
    def geo_networks(self) -> DataFrame:
        return self.table("geo_networks")

    @property
    def coupons(self) -> DataFrame:
        return self.table("coupons")

    @property
    def subscription_owners(self) -> DataFrame:
        return self.table("subscription_owners")

    @property
    def invoices(self) -> DataFrame:
        return self.table("invoices")


# Query input: a folder of Parquet tables, or a warehouse that is already open.
Source = str | Warehouse


def loaded_since(day: date) -> Column:
    """Return a predicate that matches rows loaded on or after `day`."""
    return col("loaded_at") >= lit(day).cast("timestamp_ntz")
