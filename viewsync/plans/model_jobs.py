"""Jobs that learn from the pairing: device offsets, a match scorer, guid repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsync.config import LINKABLE_AGENTS
from viewsync.functions import guid_agent
from viewsync.operators import models, pairing
from viewsync.plans.context import Pass


def device_offset_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-device clock offsets learnt from new pairs, applied to the unpaired staged plays."""
    p = Pass(spark, root)
    dev = p.staged.select(F.col("id").alias("local_id"), "device_id")
    offsets = models.device_offsets(p.new_pairs.join(dev, "local_id"))
    unpaired = (p.staged.filter(F.col("viewed_at").isNotNull())
                .join(p.all_pairs.select(F.col("local_id").alias("id")), "id", "left_anti"))
    return models.predict_remote_times(unpaired, offsets)


def match_score_model(spark: SparkSession, root: str) -> DataFrame:
    """Every timed candidate scored by a model trained on accepted and rejected candidates."""
    p = Pass(spark, root, keys_only=True)
    candidates = p.store.get_or_put("timed_candidates", lambda: pairing.timed_candidates(*p.shared_plays).select(
        "account_id", "local_id", "remote_id", "time_diff"))
    scored, metrics = models.train_match_scorer(candidates, p.all_pairs, store=p.store)
    return scored.withColumn("heldout_auc", F.lit(metrics["heldout_auc"])).withColumn(
        "heldout_accuracy", F.lit(metrics["heldout_accuracy"]))


def guid_repair_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Linkable catalog guids for in-scope plays whose guid agent links nothing."""
    p = Pass(spark, root)
    unknown = p.scoped_views.filter(
        F.col("guid").isNotNull() & ~F.coalesce(guid_agent("guid").isin(*LINKABLE_AGENTS), F.lit(False)))
    return models.guid_repairs(unknown, p.catalog, p.remote_movies)
