"""Reading the input tables with their fixed schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsync import schemas


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Scan one Parquet table with an explicit schema (filters and columns push down)."""
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy handles on the input tables of one data folder (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.overrides = dict(overrides or {})
        #: The tables of all accounts, where these hold some accounts only.
        self.whole = self

    def has(self, name: str) -> bool:
        return name in self.overrides

    def with_overrides(self, **frames: DataFrame) -> "Tables":
        """The same tables with some replaced by DataFrames (for example a later snapshot)."""
        return Tables(self.spark, self.root, {**self.overrides, **frames})

    def of_accounts(self, accounts: tuple[int, ...]) -> "Tables":
        """The same tables with the rows of ``accounts`` only; what all share stays whole.

        So do pairs, since a stored pair can hold the play of another account, which must not pair twice.
        """
        names = {"movie_history", "episode_history", "history_pages", "library_views", "staged_views",
                 "item_settings"} | (self.overrides.keys() & {"remote_movies", "remote_episodes"})
        chosen = self.with_overrides(**{n: self.read(n).filter(F.col("account_id").isin(*accounts)) for n in names})
        chosen.whole = self
        return chosen

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.path(name), schemas.INPUTS[name])

    @cached_property
    def movie_history(self) -> DataFrame:
        return self.read("movie_history")

    @cached_property
    def episode_history(self) -> DataFrame:
        return self.read("episode_history")

    @cached_property
    def history_pages(self) -> DataFrame:
        return self.read("history_pages")

    @cached_property
    def library_views(self) -> DataFrame:
        return self.read("library_views")

    @cached_property
    def staged_views(self) -> DataFrame:
        return self.read("staged_views")

    @cached_property
    def prior_pairs(self) -> DataFrame:
        return self.read("prior_pairs")

    @cached_property
    def item_settings(self) -> DataFrame:
        return self.read("item_settings")

    @cached_property
    def library_items(self) -> DataFrame:
        return self.read("library_items")

    @cached_property
    def ignored_shows(self) -> DataFrame:
        return self.read("ignored_shows")
