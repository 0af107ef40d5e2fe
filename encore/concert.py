"""The concert configuration of the generic operators.

The analytics work on any *session -> segment -> position -> item* data.  This
module names the concert schema's columns, labels, eras and declared checks so
the operators can stay parameterised.
"""

from __future__ import annotations

import datetime as dt

# The artist whose performances count in the recency analytics.
HEADLINE_ARTIST = "Quill Harbor"

# Raw catalogue tables as landed from the setlist API: every field is text.
RAW_COLUMNS: dict[str, list[str]] = {
    "artists": ["id", "artist", "slug"],
    "shows": [
        "showid", "showdate", "showyear", "showmonth", "showday", "artistid", "artist_name", "tourid",
        "tour_name", "venueid", "venue", "city", "state", "country", "setlist_notes", "permalink",
        "exclude_from_stats", "updated_at",
    ],
    "songs": [
        "songid", "song", "slug", "abbr", "artist", "debut", "last_played", "times_played", "gap",
        "debut_permalink", "last_permalink",
    ],
    "venues": ["venueid", "venuename", "short_name", "alias", "city", "state", "country", "venuenotes"],
    "setlists": [
        "uniqueid", "showid", "showdate", "showyear", "songid", "song", "slug", "nickname", "set", "position",
        "transition", "trans_mark", "tracktime", "gap", "isjam", "isjamchart", "jamchart_description",
        "isreprise", "is_original", "exclude", "footnote", "soundcheck", "setlistnotes", "meta", "reviews",
        "permalink", "tourid", "tourname", "tourwhen", "venueid", "venue", "city", "state", "country",
        "artistid", "artist_name", "artist_slug",
    ],
}

CATALOGUE_TABLES = ["artists", "shows", "songs", "venues", "setlists"]

# Landed tables with typed landing metadata (loaded_at and friends).
LANDED_TABLES = ["users", "user_attendance", "attendance_responses", "sweep_log"]

ALL_TABLES = ["artists", "venues", "songs", "shows", "setlists", "users", "user_attendance",
              "attendance_responses", "sweep_log"]

# Fields of one attendance record in an API response and in user_attendance.
ATTENDANCE_FIELDS = ["uid", "showid", "username", "showdate", "venueid", "venue", "city", "state", "artist_name"]

# Setlist slot labels: the first set, the second set and the encore.
FIRST_SET = "1"
SECOND_SET = "2"
ENCORE = "e"

# Eras of the band's history: label, first day, last day (None: still open).
INLINE_ERAS = [
    ("1.0", dt.date(1883, 1, 1), dt.date(2000, 12, 31)),
    ("2.0", dt.date(2002, 12, 31), dt.date(2004, 12, 31)),
    ("3.0", dt.date(2009, 1, 1), None),
]

# The far-future day that stands in for an open era end.
OPEN_END = dt.date(4000, 12, 13)

# Declared raw-catalogue checks: (table, column) must be unique and not null.
RAW_KEY_CHECKS = [("artists", "id"), ("shows", "showid"), ("venues", "venueid"), ("setlists", "uniqueid")]

# Columns reported by the repeated-value probe; users.uid repeats by design.
UNIQUE_PROBE_COLUMNS = [
    ("artists", "id"), ("shows", "showid"), ("venues", "venueid"), ("setlists", "uniqueid"),
    ("songs", "songid"), ("users", "uid"),
]
