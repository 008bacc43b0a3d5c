"""The shared inputs and intermediate results of one reconciliation pass.

A :class:`Pass` wires the operators together over one data folder. Results
used by several later steps (landed remote tables, staged plays, candidates,
pairs) are written once to the pass's step store on shared storage, which cuts
the lineage, survives executor loss and lets a stopped pass resume.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsync.config import ReconcileConfig
from viewsync.operators import backfill, linking, pairing, repair
from viewsync.session import scratch_path
from viewsync.sources import local, pages, remote
from viewsync.sources.sinks import StepStore
from viewsync.sources.tables import Tables

#: What linking, pairing and catalog search read of the remote tables.
KEY_COLUMNS = {"remote_movies": ["account_id", "id", "tmdb", "imdb", "watched_at"],
               "remote_episodes": ["account_id", "id", "season", "episode", "show_tvdb", "show_tmdb", "watched_at"]}


class Pass:
    """One pass of the reconciliation over the tables in ``root``."""

    def __init__(self, spark: SparkSession, root: str, config: ReconcileConfig | None = None,
                 store: StepStore | None = None, tables: Tables | None = None, store_landed: bool = True,
                 keys_only: bool = False):
        """``store_landed=False`` suits jobs that read the remote tables once: only the columns they use are landed.

        ``keys_only`` suits jobs that need no titles of remote plays: the remote tables have ``KEY_COLUMNS`` only.
        """
        self.spark = spark
        self.config = config or ReconcileConfig()
        self.tables = tables or Tables(spark, root)
        self.store = store or StepStore(spark, scratch_path(spark, "pass"))
        self.store_landed = store_landed
        self.keys_only = keys_only

    def _landed(self, name: str, build) -> DataFrame:
        def needed() -> DataFrame:
            return build().select(*KEY_COLUMNS[name]) if self.keys_only and name in KEY_COLUMNS else build()
        return self.store.get_or_put(name, needed) if self.store_landed else needed()

    # ---- remote side -------------------------------------------------------------------
    @cached_property
    def decoded(self) -> pages.DecodedPages:
        return pages.decode_pages(self.tables.history_pages)

    @cached_property
    def page_plays(self) -> DataFrame:
        """Plays decoded from landed pages, decoded once per pass."""
        return self._landed("page_plays", lambda: self.decoded.plays)

    @cached_property
    def remote_movies(self) -> DataFrame:
        existing = self.tables.overrides.get("remote_movies")
        return self._landed("remote_movies", lambda: remote.land_movies(
            self.tables.movie_history, self.page_plays, self.config.run_ts, existing))

    @cached_property
    def remote_episodes(self) -> DataFrame:
        existing = self.tables.overrides.get("remote_episodes")
        return self._landed("remote_episodes", lambda: remote.land_episodes(
            self.tables.episode_history, self.page_plays, self.config.run_ts, existing))

    @cached_property
    def remote_plays(self) -> DataFrame:
        return remote.remote_plays(self.remote_movies, self.remote_episodes)

    @cached_property
    def remote_accounts(self) -> DataFrame:
        """Accounts with at least one remote play: only these may lose local plays."""
        return self.store.get_or_put("remote_accounts", lambda: self.remote_plays.select("account_id").distinct())

    # ---- local side --------------------------------------------------------------------
    @cached_property
    def scoped_views(self) -> DataFrame:
        return local.scope_views(self.tables.library_views, self.config.sections, self.config.types)

    def _staging(self) -> tuple[DataFrame, DataFrame]:
        return local.stage_views(self.tables.library_views, self.tables.staged_views, self.config.sections, self.config.types)

    @cached_property
    def staged(self) -> DataFrame:
        return self.store.get_or_put("staged", lambda: self._staging()[0])

    @property
    def newly_staged(self) -> DataFrame:
        return self._staging()[1]

    # ---- linking and pairing -----------------------------------------------------------
    @cached_property
    def local_plays(self) -> DataFrame:
        """Staged plays by title; with ``linked_plays`` they stand for all candidates.

        Whole staged rows are stored only for passes that have asked for them before.
        """
        return linking.local_plays(self.staged if "staged" in self.__dict__ else self._staging()[0])

    @cached_property
    def linked_plays(self) -> DataFrame:
        """Remote plays by every key of their title."""
        return linking.remote_plays(self.remote_movies, self.remote_episodes, self.config.tz)

    @cached_property
    def shared_plays(self) -> tuple[DataFrame, DataFrame]:
        """The ``local_plays`` and ``linked_plays`` of titles that both logs have."""
        return linking.split_logs(self.store.get_or_put("shared_plays", lambda: linking.shared_titles(
            self.local_plays, self.linked_plays)))

    @cached_property
    def candidates(self) -> DataFrame:
        """Every combination of a title's plays, for jobs that return or score combinations."""
        return self.store.get_or_put("candidates", lambda: linking.link_candidates(
            self.staged, self.remote_movies, self.remote_episodes, self.config.tz))

    @cached_property
    def prior_pairs(self) -> DataFrame:
        return self.tables.prior_pairs

    @cached_property
    def exact_pairs(self) -> DataFrame:
        return pairing.pair_plays(*self.shared_plays, self.prior_pairs,
                                  StepStore(self.spark, f"{self.store.root}/exact"), exact_only=True).select(
            "account_id", "local_id", "remote_id")

    @cached_property
    def walked_pairs(self) -> DataFrame:
        """This pass's pairs, and the earlier ones whose plays link, with both times."""
        return self.walk(self.prior_pairs)

    def walk(self, pairs: DataFrame) -> DataFrame:
        return pairing.walk_plays(*self.shared_plays, pairs, StepStore(self.spark, f"{self.store.root}/greedy"))

    @cached_property
    def new_pairs(self) -> DataFrame:
        return self.walked_pairs.filter("NOT stored").select(
            "account_id", "local_id", "remote_id", "time_diff", (F.col("time_diff") == 0).alias("exact"))

    @cached_property
    def all_pairs(self) -> DataFrame:
        """Earlier pairs plus this pass's pairs; ids stay unique on both sides."""
        return (self.prior_pairs.select("account_id", "local_id", "remote_id")
                .unionByName(self.new_pairs.select("account_id", "local_id", "remote_id")))

    def count_open(self) -> DataFrame:
        """Per account, how many candidates are open: both ids free after the exact pass, times known.

        The full walk visits every exact candidate first, in the exact pass's own
        order, so the exact pass's pairs are the walk's pairs with ``exact``.
        """
        exact = self.new_pairs.filter(F.col("exact"))
        taken = self.prior_pairs.select("local_id", "remote_id").unionByName(
            exact.select("local_id", "remote_id"))
        return pairing.count_open(*self.shared_plays, taken)

    # ---- backfill ----------------------------------------------------------------------
    @cached_property
    def kept_episodes(self) -> DataFrame:
        return backfill.exclude_ignored(self.remote_episodes, self.tables.ignored_shows)

    @cached_property
    def keyed_events(self) -> DataFrame:
        return backfill.keyed_events(self.remote_movies, self.kept_episodes)

    @cached_property
    def free_remote(self) -> tuple[DataFrame, DataFrame]:
        """The ``KEY_COLUMNS`` of remote movie and episode plays without a pair, far fewer than all plays."""
        paired = self.all_pairs.select(F.col("remote_id").alias("id"))
        return tuple(self.store.get_or_put(f"free_{name}", lambda df=df, name=name: df.select(*KEY_COLUMNS[name]).join(paired, "id", "left_anti"))
                     for name, df in (("remote_movies", self.remote_movies), ("remote_episodes", self.remote_episodes)))

    @cached_property
    def missing_plays(self) -> DataFrame:
        movies, episodes = self.free_remote
        keyed = backfill.keyed_events(movies, backfill.exclude_ignored(episodes, self.tables.ignored_shows))
        return self.store.get_or_put("missing", lambda: backfill.find_missing_plays(keyed, self.all_pairs, *self.shared_plays))

    @cached_property
    def catalog(self) -> DataFrame:
        return backfill.build_catalog(self.tables.library_items, self.config.sections)

    @cached_property
    def catalog_matches(self) -> DataFrame:
        return self.store.get_or_put("catalog_matches", lambda: backfill.match_catalog(
            self.missing_plays, self.catalog))

    @cached_property
    def backfilled(self) -> DataFrame:
        everyone = self.tables.whole
        taken = (everyone.library_views.select("id").unionByName(everyone.staged_views.select("id"))
                 .unionByName(everyone.prior_pairs.select(F.col("local_id").alias("id"))))
        return self.store.get_or_put("backfilled", lambda: backfill.backfill_views(
            self.catalog_matches, taken, self.config.run_ts))

    # ---- repair ------------------------------------------------------------------------
    @cached_property
    def corrections(self) -> DataFrame:
        return repair.time_corrections(self.walked_pairs)

    @cached_property
    def corrected_logs(self) -> DataFrame:
        """The play log and its staged copy, as in ``local.both_logs``, with the same corrections."""
        return repair.apply_corrections(self._both_logs(self.tables.library_views), self.corrections)

    def _both_logs(self, views: DataFrame) -> DataFrame:
        return local.both_logs(views, self.tables.staged_views, self.config.sections, self.config.types)

    @cached_property
    def marked_logs(self) -> DataFrame:
        """``corrected_logs`` with ``doomed`` as in ``marked_views``; of the staged copy, only plays in a pair are left."""
        paired = self.all_pairs.select(F.col("local_id").alias("id"), F.lit(True).alias("_paired")).distinct()
        marked = repair.mark_doomed(self.corrected_logs, self.all_pairs, self.remote_accounts, self.config.sections)
        return (marked.join(paired, "id", "left").withColumn("in_copy", F.col("in_copy") & F.coalesce("_paired", F.lit(False)))
                .drop("_paired").filter("in_log OR in_copy"))

    @cached_property
    def marked_views(self) -> DataFrame:
        """The corrected log with ``doomed``, true for the plays that pruning deletes."""
        marked = repair.mark_doomed(self.tables.library_views, self.all_pairs, self.remote_accounts, self.config.sections)
        return repair.apply_corrections(marked, self.corrections)

    @property
    def pruned_views(self) -> DataFrame:
        return self.marked_views.filter("NOT doomed").drop("doomed")

    @property
    def deleted_views(self) -> DataFrame:
        return self.marked_views.filter("doomed").drop("doomed")

    @cached_property
    def kept_plays(self) -> DataFrame:
        """What rollups need of the pruned log."""
        return self.store.get_or_put("kept_plays", lambda: self.pruned_views.select("account_id", "guid", "viewed_at"))

    @cached_property
    def prunable_accounts(self) -> DataFrame:
        return self.store.get_or_put("prunable_accounts", lambda: repair.prunable_accounts(self.kept_plays, self.remote_accounts))

    @cached_property
    def pruned_settings(self) -> DataFrame:
        return repair.prune_item_settings(self.tables.item_settings, self.kept_plays, self.prunable_accounts)

    @cached_property
    def pruned_staged(self) -> DataFrame:
        staged = local.staged_rows(self._both_logs(self.scoped_views))
        return repair.prune_staged(repair.apply_corrections(staged, self.corrections), self.all_pairs)

    def refreshed_settings(self, last_viewed: bool = True, view_count: bool = True) -> DataFrame:
        return repair.repair_item_settings(self.tables.item_settings, self.kept_plays, self.prunable_accounts, last_viewed, view_count)

    def remote_with_kind(self) -> DataFrame:
        """Remote plays of both kinds with their title text and title id."""
        m = self.remote_movies.select("account_id", F.col("id").alias("remote_id"),
                                      F.lit("movie").alias("kind"), "title",
                                      F.col("trakt").alias("title_trakt"), "watched_at")
        e = self.remote_episodes.select("account_id", F.col("id").alias("remote_id"),
                                        F.lit("episode").alias("kind"),
                                        F.col("episode_title").alias("title"),
                                        F.col("episode_trakt").alias("title_trakt"), "watched_at")
        return m.unionByName(e)
