"""Explicit schemas of every table the engine reads or writes.

Reading with a fixed schema (never inference) keeps scans cheap, rejects drift
early and lets Catalyst prune nested fields down to what a query touches.
"""

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
TS, NTZ = T.TimestampType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MOVIE_IDS = _struct(("trakt", L), ("slug", S), ("imdb", S), ("tmdb", L))
MOVIE = _struct(("title", S), ("year", I), ("ids", MOVIE_IDS))
SHOW_IDS = _struct(("trakt", L), ("slug", S), ("tvdb", L), ("imdb", S), ("tmdb", L), ("tvrage", L))
SHOW = _struct(("title", S), ("year", I), ("ids", SHOW_IDS))
EPISODE_IDS = _struct(("trakt", L), ("tvdb", L), ("imdb", S), ("tmdb", L), ("tvrage", L))
EPISODE = _struct(("season", I), ("number", I), ("title", S), ("ids", EPISODE_IDS))

# Remote movie plays as delivered, one row per delivery.
MOVIE_HISTORY = _struct(("id", L), ("account_id", L), ("watched_at", S), ("action", S),
                        ("movie", MOVIE), ("received_at", TS))
# Remote episode plays as delivered.
EPISODE_HISTORY = _struct(("id", L), ("account_id", L), ("watched_at", S), ("action", S),
                          ("show", SHOW), ("episode", EPISODE), ("received_at", TS))
# Raw landed pages: a JSON array of plays per body.
HISTORY_PAGES = _struct(("page_id", L), ("account_id", L), ("kind", S), ("page", I),
                        ("fetched_at", TS), ("body", S))
# One element of a page body, for either kind.
PAGE_PLAY = _struct(("watched_at", S), ("action", S), ("type", S),
                    ("movie", MOVIE), ("show", SHOW), ("episode", EPISODE))

# The local play log and its staged copy share these 15 columns.
VIEW_COLUMNS = ["id", "account_id", "guid", "metadata_type", "library_section_id",
                "grandparent_title", "parent_index", "parent_title", "index", "title",
                "thumb_url", "viewed_at", "grandparent_guid", "originally_available_at",
                "device_id"]
LIBRARY_VIEWS = _struct(("id", L), ("account_id", L), ("guid", S), ("metadata_type", I),
                        ("library_section_id", I), ("grandparent_title", S),
                        ("parent_index", I), ("parent_title", S), ("index", I), ("title", S),
                        ("thumb_url", S), ("viewed_at", NTZ), ("grandparent_guid", S),
                        ("originally_available_at", NTZ), ("device_id", L))
STAGED_VIEWS = LIBRARY_VIEWS
PRIOR_PAIRS = _struct(("remote_id", L), ("local_id", L), ("account_id", L), ("date_added", NTZ))
ITEM_SETTINGS = _struct(("id", L), ("account_id", L), ("guid", S), ("rating", D),
                        ("view_offset", L), ("view_count", I), ("last_viewed_at", NTZ),
                        ("updated_at", NTZ))
ITEM_SETTINGS_COLUMNS = [f.name for f in ITEM_SETTINGS.fields]
LIBRARY_ITEMS = _struct(("id", L), ("guid", S), ("section_type", S), ("library_section_id", I),
                        ("metadata_type", I), ("title", S), ("grandparent_title", S),
                        ("parent_index", I), ("index", I), ("year", I), ("added_at", NTZ))
IGNORED_SHOWS = _struct(("account_id", L), ("tvdb", S), ("enable", I))

INPUTS = {
    "movie_history": MOVIE_HISTORY,
    "episode_history": EPISODE_HISTORY,
    "history_pages": HISTORY_PAGES,
    "library_views": LIBRARY_VIEWS,
    "staged_views": STAGED_VIEWS,
    "prior_pairs": PRIOR_PAIRS,
    "item_settings": ITEM_SETTINGS,
    "library_items": LIBRARY_ITEMS,
    "ignored_shows": IGNORED_SHOWS,
}

# Landed remote tables, one row per play id.
REMOTE_MOVIE_COLUMNS = ["account_id", "id", "title", "year", "tmdb", "imdb", "slug", "trakt",
                        "watched_at", "date_added"]
REMOTE_EPISODE_ID_COLUMNS = ["show_trakt", "show_slug", "show_tvdb", "show_imdb", "show_tmdb",
                             "show_tvrage", "episode_trakt", "episode_tvdb", "episode_imdb",
                             "episode_tmdb", "episode_tvrage"]
REMOTE_EPISODE_COLUMNS = (["account_id", "id", "show_title", "show_year", "season", "episode",
                           "episode_title"] + REMOTE_EPISODE_ID_COLUMNS
                          + ["watched_at", "date_added"])
