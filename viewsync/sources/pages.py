"""Decoding landed history pages (JSON arrays of plays) into rows.

Bodies are parsed once into Spark's VARIANT type inside the JVM. A page whose
body is empty, not JSON or not an array is quarantined; inside a valid page
only objects whose ``id`` is a JSON integer are plays, other elements are
quarantined with their position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class DecodedPages:
    """Plays, rejected pages and rejected elements of one decode."""

    plays: DataFrame
    bad_pages: DataFrame
    bad_elements: DataFrame


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def _elements(pages: DataFrame) -> DataFrame:
    """One row per element ``_e`` of each page that is a JSON array, and one with a ``reason`` per other page.

    The parser stops behind the first value, so text after it would go unnoticed. A body is therefore parsed
    once inside a list, before its own hash: only a body that is one whole value leaves the two as they were.
    Repeated keys in a play are no reason to lose a page; the last one counts.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sealed = pages.withColumn("_seal", F.sha2("body", 256)).withColumn(
        "_list", F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',"'), "_seal", F.lit('"]'))))
    listed = sealed.withColumn("_list", F.try_variant_get("_list", "$", "array<variant>"))
    whole = (F.size("_list") == 2) & (F.try_variant_get(F.try_element_at("_list", F.lit(2)), "$", "string") == F.col("_seal"))
    parsed = listed.withColumn("_v", F.when(whole, F.try_element_at("_list", F.lit(1))))
    parsed = parsed.withColumn("_arr", F.try_variant_get("_v", "$", "array<variant>"))
    reason = (F.when(F.col("_arr").isNotNull(), F.lit(None))
              .when(F.trim(F.coalesce("body", F.lit(""))) == "", F.lit("empty_body"))
              .when(F.col("_v").isNull(), F.lit("invalid_json")).otherwise(F.lit("not_an_array")))
    # The outer form keeps the optimizer from parsing once more to filter pages before they are exploded.
    return parsed.select("page_id", "account_id", "kind", "fetched_at", reason.alias("reason"),
                         F.posexplode_outer("_arr").alias("position", "_e"))


def decode_pages(pages: DataFrame) -> DecodedPages:
    """Split pages into plays (one row per element that is a play) and quarantine sets."""
    rows = _elements(pages)
    bad_pages = rows.filter("reason IS NOT NULL").select("page_id", "account_id", "kind", "fetched_at", "reason")
    elements = rows.filter("position IS NOT NULL").drop("reason")
    id_type = F.schema_of_variant(F.try_variant_get("_e", "$.id", "variant"))
    is_object = F.schema_of_variant("_e").startswith("OBJECT")
    is_play = is_object & (id_type == F.lit("BIGINT"))
    elements = elements.withColumn("_is_play", F.coalesce(is_play, F.lit(False)))
    bad_elements = elements.filter(~F.col("_is_play")).select(
        "page_id", "position", "account_id", "kind",
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit("not_an_object"))
        .otherwise(F.lit("id_not_integer")).alias("reason"))
    e = F.col("_e")
    plays = elements.filter("_is_play").select(
        "page_id", F.col("position").cast("int").alias("position"), "account_id", "kind",
        "fetched_at",
        _get(e, "$.id", "bigint").alias("id"),
        _get(e, "$.watched_at", "string").alias("watched_at"),
        _get(e, "$.action", "string").alias("action"),
        F.struct(_get(e, "$.movie.title", "string").alias("title"),
                 _get(e, "$.movie.year", "int").alias("year"),
                 F.struct(_get(e, "$.movie.ids.trakt", "bigint").alias("trakt"),
                          _get(e, "$.movie.ids.slug", "string").alias("slug"),
                          _get(e, "$.movie.ids.imdb", "string").alias("imdb"),
                          _get(e, "$.movie.ids.tmdb", "bigint").alias("tmdb")).alias("ids"))
        .alias("movie"),
        F.struct(_get(e, "$.show.title", "string").alias("title"),
                 _get(e, "$.show.year", "int").alias("year"),
                 F.struct(_get(e, "$.show.ids.trakt", "bigint").alias("trakt"),
                          _get(e, "$.show.ids.slug", "string").alias("slug"),
                          _get(e, "$.show.ids.tvdb", "bigint").alias("tvdb"),
                          _get(e, "$.show.ids.imdb", "string").alias("imdb"),
                          _get(e, "$.show.ids.tmdb", "bigint").alias("tmdb"),
                          _get(e, "$.show.ids.tvrage", "bigint").alias("tvrage")).alias("ids"))
        .alias("show"),
        F.struct(_get(e, "$.episode.season", "int").alias("season"),
                 _get(e, "$.episode.number", "int").alias("number"),
                 _get(e, "$.episode.title", "string").alias("title"),
                 F.struct(_get(e, "$.episode.ids.trakt", "bigint").alias("trakt"),
                          _get(e, "$.episode.ids.tvdb", "bigint").alias("tvdb"),
                          _get(e, "$.episode.ids.imdb", "string").alias("imdb"),
                          _get(e, "$.episode.ids.tmdb", "bigint").alias("tmdb"),
                          _get(e, "$.episode.ids.tvrage", "bigint").alias("tvrage")).alias("ids"))
        .alias("episode"),
    )
    return DecodedPages(plays=plays, bad_pages=bad_pages, bad_elements=bad_elements)


def page_play_rows(plays: DataFrame) -> DataFrame:
    """The flat per-play view of decoded pages, one row per (page, position)."""
    movie = F.col("kind") == "movies"
    return plays.select(
        "page_id", "position", "account_id", "kind", "fetched_at", "id", "watched_at",
        F.when(movie, F.col("movie.title")).otherwise(F.col("episode.title")).alias("title"),
        F.when(~movie, F.col("show.title")).alias("show_title"),
        F.when(movie, F.col("movie.year")).otherwise(F.col("show.year")).alias("year"),
        F.when(~movie, F.col("episode.season")).alias("season"),
        F.when(~movie, F.col("episode.number")).alias("number"),
        F.when(movie, F.col("movie.ids.imdb")).otherwise(F.col("show.ids.imdb")).alias("imdb"),
        F.when(movie, F.col("movie.ids.tmdb")).otherwise(F.col("show.ids.tmdb")).alias("tmdb"),
        F.when(~movie, F.col("show.ids.tvdb")).alias("tvdb"),
    )
