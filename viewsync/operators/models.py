"""Learned helpers: device clock offsets, a candidate scorer and guid repairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewsync.config import GUID_PREFIX_LENGTH, LINKABLE_AGENTS
from viewsync.functions import guid_agent, guid_key, join_parts
from viewsync.operators.ranking import lower_median
from viewsync.sources.sinks import StepStore


def device_offsets(pairs_with_device: DataFrame) -> DataFrame:
    """Per (account, device): the median signed drift of its pairs and how many trained it."""
    g = ["account_id", "device_id"]
    med = lower_median(pairs_with_device, g, "time_diff", "offset_seconds")
    n = pairs_with_device.groupBy(*g).agg(F.count("*").alias("training_pairs"))
    med = med.select(F.col("account_id").alias("_a"), F.col("device_id").alias("_d"),
                     "offset_seconds")
    return n.join(med, (n["account_id"] == med["_a"]) & n["device_id"].eqNullSafe(med["_d"])).select(
        *g, "offset_seconds", "training_pairs")


def predict_remote_times(unpaired: DataFrame, offsets: DataFrame) -> DataFrame:
    """Predicted remote wall-clock time of unpaired plays: local time plus the device offset."""
    o = offsets.select(F.col("account_id").alias("_a"), F.col("device_id").alias("_d"),
                       "offset_seconds", "training_pairs")
    j = unpaired.join(o, (unpaired["account_id"] == o["_a"]) & unpaired["device_id"].eqNullSafe(o["_d"]))
    return j.select(F.col("id").alias("local_id"), "account_id", "device_id", "viewed_at",
                    "offset_seconds", "training_pairs",
                    F.timestamp_add("SECOND", F.col("offset_seconds"), F.col("viewed_at"))
                    .alias("predicted_time"))


def count_rivals(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per candidate: how many candidates its two plays have, their least distances, and whether it became a pair."""
    c = candidates.filter(F.col("time_diff").isNotNull()).withColumn("_abs", F.abs("time_diff"))
    per_local = c.groupBy("local_id").agg(F.count("*").alias("_n_local"),
                                          F.min("_abs").alias("_best_local"))
    per_remote = c.groupBy("remote_id").agg(F.count("*").alias("_n_remote"),
                                            F.min("_abs").alias("_best_remote"))
    accepted = pairs.select(F.col("remote_id").alias("_remote"), F.col("local_id").alias("_local"))
    # Matched by remote id, by which the rows are dealt out already; the difference keeps the other id out of the shuffle's key.
    is_pair = (F.col("remote_id") == F.col("_remote")) & (F.col("local_id") - F.col("_local") == 0)
    return (c.join(per_local, "local_id").join(per_remote, "remote_id").join(accepted, is_pair, "left")
            .withColumn("label", F.col("_remote").isNotNull().cast("double")).drop("_remote", "_local", "_abs"))


def candidate_features(counted: DataFrame) -> DataFrame:
    """Per candidate: distance features relative to the other candidates of its two plays."""
    return counted.withColumn("_abs", F.abs("time_diff")).select(
        "account_id", "local_id", "remote_id", "time_diff", "label",
        F.log1p("_abs").alias("log_distance"),
        (F.col("_abs") == 0).cast("double").alias("exact"),
        ((F.col("_abs") % 3600 == 0) & (F.col("_abs") > 0)).cast("double").alias("whole_hours"),
        F.log1p(F.col("_abs") - F.col("_best_local")).alias("gap_to_best_local"),
        F.log1p(F.col("_abs") - F.col("_best_remote")).alias("gap_to_best_remote"),
        F.log1p("_n_local").alias("log_local_candidates"),
        F.log1p("_n_remote").alias("log_remote_candidates"))


FEATURES = ["log_distance", "exact", "whole_hours", "gap_to_best_local", "gap_to_best_remote",
            "log_local_candidates", "log_remote_candidates"]


def train_match_scorer(candidates: DataFrame, pairs: DataFrame, holdout_share: float = 0.2,
                       store: StepStore | None = None):
    """Logistic regression on candidate features; label = the candidate became a pair.

    Splits by a hash of the local id so a play's candidates stay on one side.
    Returns ``(scored, metrics)``: every candidate with its score and split, and
    held-out accuracy and area under ROC. With a ``store``, candidates are compared once and kept there.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler

    counted = count_rivals(candidates, pairs)
    if store is not None:
        counted = store.get_or_put("rivals", lambda rows=counted: rows)
    data = candidate_features(counted).withColumn(
        "split", F.when(F.pmod(F.xxhash64("local_id"), F.lit(100)) < int(holdout_share * 100), F.lit("test"))
        .otherwise(F.lit("train")))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                             LogisticRegression(maxIter=50, regParam=0.01)]).fit(
        data.filter(F.col("split") == "train"))
    scored = model.transform(data)
    test = scored.filter(F.col("split") == "test")
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(test)
    acc = test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    from pyspark.ml.functions import vector_to_array

    out = scored.select("account_id", "local_id", "remote_id", "time_diff", "label", "split",
                        vector_to_array("probability")[1].alias("score"))
    return out, {"heldout_auc": auc, "heldout_accuracy": acc}


def _norm(c: str):
    return F.lower(F.trim(F.col(c)))


# Preference among linkable agents when a show is known under several (lower wins).
AGENT_PREFERENCE = {"thetvdb:": 0, "themoviedb:": 1, "imdb:": 2}


def guid_repairs(unlinkable: DataFrame, catalog: DataFrame, remote_movies: DataFrame) -> DataFrame:
    """Linkable guids for plays whose guid agent links nothing.

    Episodes get the id that the show's other catalog episodes carry, with the play's own season and
    episode. Movies get the IMDB id of the remote plays with the same title. A title that stands for
    several ids, or a play without season or episode number, gets no suggestion. Suggestions have the
    prefix and query tail that most catalog guids have, so that catalog search finds them too.
    """
    agent = guid_agent("guid")
    linkable = catalog.filter(F.coalesce(agent.isin(*LINKABLE_AGENTS), F.lit(False)))
    shape = (linkable.filter(F.instr("guid", "?") > 0)
             .groupBy(F.substring("guid", 1, GUID_PREFIX_LENGTH).alias("prefix"),
                      F.substring_index("guid", "?", -1).alias("tail"))
             .count().orderBy(F.desc("count"), "prefix", "tail").first())
    prefix, tail = (shape["prefix"], shape["tail"]) if shape else ("com.medialib.agent.", "lang=en")

    def suggest(hits: DataFrame, key, source: str) -> DataFrame:
        return hits.select(F.col("id").alias("local_id"), "account_id", "guid",
                           F.concat(F.lit(prefix), F.col("_agent"), F.lit("//"), key, F.lit(f"?{tail}"))
                           .alias("suggested_guid"), F.lit(source).alias("source")
                           ).filter(F.col("suggested_guid").isNotNull())

    rank = F.lit(len(AGENT_PREFERENCE))
    for name, value in AGENT_PREFERENCE.items():
        rank = F.when(agent == name, F.lit(value)).otherwise(rank)
    shows = (linkable.filter(F.col("metadata_type") == 4)
             .groupBy(_norm("grandparent_title").alias("_show"), rank.alias("_rank"), agent.alias("_agent"))
             .agg(F.min(F.split(guid_key("guid"), "/")[0]).alias("_id"),
                  F.max(F.split(guid_key("guid"), "/")[0]).alias("_other"))
             .groupBy("_show").agg(F.min(F.struct("_rank", "_agent", "_id", "_other")).alias("_s"))
             .select("_show", "_s.*").filter("_id = _other"))
    episodes = unlinkable.filter(F.col("metadata_type") == 4).withColumn("_show", _norm("grandparent_title"))
    titles = (remote_movies.filter(F.col("imdb").isNotNull()).groupBy(_norm("title").alias("_title"))
              .agg(F.min("imdb").alias("_id"), F.max("imdb").alias("_other")).filter("_id = _other")
              .withColumn("_agent", F.lit("imdb:")))
    movies = unlinkable.filter(F.col("metadata_type") == 1).withColumn("_title", _norm("title"))
    return (suggest(episodes.join(shows, "_show"), join_parts("_id", "parent_index", "index"), "show_siblings")
            .unionByName(suggest(movies.join(titles, "_title"), F.col("_id"), "remote_title")))
