"""Staging: rename raw text columns and cast them to their types.

Each staged table is described by a column spec ``(output, raw, type)`` where
``type`` is ``None`` for text copied byte for byte.  One ``select`` applies the
spec, so staging is a single projection that Catalyst fuses into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.casts import strict_cast, strict_sql

Spec = list[tuple[str, str, str | None]]

STAGE_ARTISTS: Spec = [("artist_id", "id", "int"), ("artist", "artist", None), ("slug", "slug", None)]

STAGE_SHOWS: Spec = [
    ("show_id", "showid", "int"),
    ("tour_id", "tourid", None),
    ("venue_id", "venueid", None),
    ("venue", "venue", None),
    ("country", "country", None),
    ("show_year", "showyear", "int"),
    ("city", "city", None),
    ("artist_name", "artist_name", None),
    ("tour_name", "tour_name", None),
    ("show_day", "showday", "int"),
    ("artist_id", "artistid", "int"),
    ("show_month", "showmonth", "int"),
    ("updated_at", "updated_at", None),
    ("is_excluded_from_stats", "exclude_from_stats", "boolean"),
    ("state", "state", None),
    ("setlist_notes", "setlist_notes", None),
    ("permalink", "permalink", None),
    ("show_date", "showdate", "date"),
]

STAGE_SONGS: Spec = [
    ("song_id", "songid", None),
    ("song", "song", None),
    ("debut", "debut", None),
    ("artist", "artist", None),
    ("gap", "gap", None),
    ("last_played", "last_played", "date"),
    ("abbreviation", "abbr", None),
    ("slug", "slug", None),
    ("debut_permalink", "debut_permalink", None),
    ("last_permalink", "last_permalink", None),
]

STAGE_VENUES: Spec = [
    ("venue_id", "venueid", "int"),
    ("venue_name", "venuename", None),
    ("short_name", "short_name", None),
    ("city", "city", None),
    ("state", "state", None),
    ("country", "country", None),
    ("alias", "alias", None),
    ("venue_notes", "venuenotes", None),
]

# row_count is the constant 1 and has no raw column.
STAGE_SETLISTS: Spec = [
    ("unique_id", "uniqueid", "int"),
    ("song_id", "songid", "int"),
    ("show_id", "showid", "int"),
    ("tour_id", "tourid", "int"),
    ("artist_id", "artistid", "int"),
    ("venue_id", "venueid", "int"),
    ("song", "song", None),
    ("position", "position", "int"),
    ("_set", "set", None),
    ("tour_name", "tourname", None),
    ("tour_when", "tourwhen", None),
    ("venue", "venue", None),
    ("city", "city", None),
    ("state", "state", None),
    ("country", "country", None),
    ("show_date", "showdate", "date"),
    ("showyear", "showyear", None),
    ("setlistnotes", "setlistnotes", None),
    ("artist_name", "artist_name", None),
    ("is_jame_chart", "isjamchart", "boolean"),
    ("sound_check_songs", "soundcheck", None),
    ("is_original", "is_original", "boolean"),
    ("is_excluded", "exclude", "boolean"),
    ("gap", "gap", None),
    ("transition", "transition", None),
    ("tracktime", "tracktime", None),
    ("nickname", "nickname", None),
    ("is_reprise", "isreprise", None),
    ("meta", "meta", None),
    ("jamchart_description", "jamchart_description", None),
    ("reviews", "reviews", None),
    ("artist_slug", "artist_slug", None),
    ("permalink", "permalink", None),
    ("trans_mark", "trans_mark", None),
    ("is_jam", "isjam", None),
    ("footnote", "footnote", None),
    ("slug", "slug", None),
    ("row_count", "", "const1"),
]

STAGE_SPECS: dict[str, tuple[str, Spec]] = {
    "stage_artists": ("artists", STAGE_ARTISTS),
    "stage_shows": ("shows", STAGE_SHOWS),
    "stage_songs": ("songs", STAGE_SONGS),
    "stage_venues": ("venues", STAGE_VENUES),
    "stage_setlists": ("setlists", STAGE_SETLISTS),
}


def _column(out: str, raw: str, typ: str | None) -> Column:
    if typ is None:
        return F.col(raw).alias(out)
    if typ == "const1":
        return F.lit(1).cast("int").alias(out)
    return strict_cast(raw, typ, name=raw).alias(out)


def apply_spec(raw: DataFrame, spec: Spec) -> DataFrame:
    """Rename and cast ``raw`` by ``spec`` in one projection."""
    return raw.select(*[_column(o, r, t) for o, r, t in spec])


def spec_sql(path: str, spec: Spec) -> str:
    """``apply_spec`` over the Parquet table at ``path`` as a SQL query."""
    def value(raw: str, typ: str | None) -> str:
        return f"`{raw}`" if typ is None else "1" if typ == "const1" else strict_sql(raw, typ)

    columns = ",\n  ".join(f"{value(raw, typ)} AS `{out}`" for out, raw, typ in spec)
    return f"SELECT\n  {columns}\nFROM parquet.`{path}`"


def cast_checks(spec: Spec) -> list[tuple[str, str]]:
    """The ``(raw column, type)`` pairs a spec casts."""
    return [(r, t) for _, r, t in spec if t not in (None, "const1")]


def stage_artists(raw: DataFrame) -> DataFrame:
    return apply_spec(raw, STAGE_ARTISTS)


def stage_shows(raw: DataFrame) -> DataFrame:
    return apply_spec(raw, STAGE_SHOWS)


def stage_songs(raw: DataFrame) -> DataFrame:
    return apply_spec(raw, STAGE_SONGS)


def stage_venues(raw: DataFrame) -> DataFrame:
    return apply_spec(raw, STAGE_VENUES)


def stage_setlists(raw: DataFrame) -> DataFrame:
    return apply_spec(raw, STAGE_SETLISTS)
