-- NULL count of every catalogue column.
select 'artists' as table_name, 'id' as column_name, count(*) filter (where "id" is null)::bigint as null_rows, count(*)::bigint as total_rows, count(*) filter (where "id" is null) = 0 as passed from artists
union all select 'artists' as table_name, 'artist' as column_name, count(*) filter (where "artist" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from artists
union all select 'artists' as table_name, 'slug' as column_name, count(*) filter (where "slug" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from artists
union all select 'shows' as table_name, 'showid' as column_name, count(*) filter (where "showid" is null)::bigint as null_rows, count(*)::bigint as total_rows, count(*) filter (where "showid" is null) = 0 as passed from shows
union all select 'shows' as table_name, 'showdate' as column_name, count(*) filter (where "showdate" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'showyear' as column_name, count(*) filter (where "showyear" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'showmonth' as column_name, count(*) filter (where "showmonth" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'showday' as column_name, count(*) filter (where "showday" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'artistid' as column_name, count(*) filter (where "artistid" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'artist_name' as column_name, count(*) filter (where "artist_name" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'tourid' as column_name, count(*) filter (where "tourid" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'tour_name' as column_name, count(*) filter (where "tour_name" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'venueid' as column_name, count(*) filter (where "venueid" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'venue' as column_name, count(*) filter (where "venue" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'city' as column_name, count(*) filter (where "city" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'state' as column_name, count(*) filter (where "state" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'country' as column_name, count(*) filter (where "country" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'setlist_notes' as column_name, count(*) filter (where "setlist_notes" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'permalink' as column_name, count(*) filter (where "permalink" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'exclude_from_stats' as column_name, count(*) filter (where "exclude_from_stats" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'shows' as table_name, 'updated_at' as column_name, count(*) filter (where "updated_at" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from shows
union all select 'songs' as table_name, 'songid' as column_name, count(*) filter (where "songid" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from songs
union all select 'songs' as table_name, 'song' as column_name, count(*) filter (where "song" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from songs
union all select 'songs' as table_name, 'slug' as column_name, count(*) filter (where "slug" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from songs
union all select 'songs' as table_name, 'abbr' as column_name, count(*) filter (where "abbr" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from songs
union all select 'songs' as table_name, 'artist' as column_name, count(*) filter (where "artist" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from songs
union all select 'songs' as table_name, 'debut' as column_name, count(*) filter (where "debut" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from songs
union all select 'songs' as table_name, 'last_played' as column_name, count(*) filter (where "last_played" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from songs
union all select 'songs' as table_name, 'times_played' as column_name, count(*) filter (where "times_played" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from songs
union all select 'songs' as table_name, 'gap' as column_name, count(*) filter (where "gap" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from songs
union all select 'songs' as table_name, 'debut_permalink' as column_name, count(*) filter (where "debut_permalink" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from songs
union all select 'songs' as table_name, 'last_permalink' as column_name, count(*) filter (where "last_permalink" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from songs
union all select 'venues' as table_name, 'venueid' as column_name, count(*) filter (where "venueid" is null)::bigint as null_rows, count(*)::bigint as total_rows, count(*) filter (where "venueid" is null) = 0 as passed from venues
union all select 'venues' as table_name, 'venuename' as column_name, count(*) filter (where "venuename" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from venues
union all select 'venues' as table_name, 'short_name' as column_name, count(*) filter (where "short_name" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from venues
union all select 'venues' as table_name, 'alias' as column_name, count(*) filter (where "alias" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from venues
union all select 'venues' as table_name, 'city' as column_name, count(*) filter (where "city" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from venues
union all select 'venues' as table_name, 'state' as column_name, count(*) filter (where "state" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from venues
union all select 'venues' as table_name, 'country' as column_name, count(*) filter (where "country" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from venues
union all select 'venues' as table_name, 'venuenotes' as column_name, count(*) filter (where "venuenotes" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from venues
union all select 'setlists' as table_name, 'uniqueid' as column_name, count(*) filter (where "uniqueid" is null)::bigint as null_rows, count(*)::bigint as total_rows, count(*) filter (where "uniqueid" is null) = 0 as passed from setlists
union all select 'setlists' as table_name, 'showid' as column_name, count(*) filter (where "showid" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'showdate' as column_name, count(*) filter (where "showdate" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'showyear' as column_name, count(*) filter (where "showyear" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'songid' as column_name, count(*) filter (where "songid" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'song' as column_name, count(*) filter (where "song" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'slug' as column_name, count(*) filter (where "slug" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'nickname' as column_name, count(*) filter (where "nickname" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'set' as column_name, count(*) filter (where "set" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'position' as column_name, count(*) filter (where "position" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'transition' as column_name, count(*) filter (where "transition" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'trans_mark' as column_name, count(*) filter (where "trans_mark" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'tracktime' as column_name, count(*) filter (where "tracktime" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'gap' as column_name, count(*) filter (where "gap" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'isjam' as column_name, count(*) filter (where "isjam" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'isjamchart' as column_name, count(*) filter (where "isjamchart" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'jamchart_description' as column_name, count(*) filter (where "jamchart_description" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'isreprise' as column_name, count(*) filter (where "isreprise" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'is_original' as column_name, count(*) filter (where "is_original" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'exclude' as column_name, count(*) filter (where "exclude" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'footnote' as column_name, count(*) filter (where "footnote" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'soundcheck' as column_name, count(*) filter (where "soundcheck" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'setlistnotes' as column_name, count(*) filter (where "setlistnotes" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'meta' as column_name, count(*) filter (where "meta" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'reviews' as column_name, count(*) filter (where "reviews" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'permalink' as column_name, count(*) filter (where "permalink" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'tourid' as column_name, count(*) filter (where "tourid" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'tourname' as column_name, count(*) filter (where "tourname" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'tourwhen' as column_name, count(*) filter (where "tourwhen" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'venueid' as column_name, count(*) filter (where "venueid" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'venue' as column_name, count(*) filter (where "venue" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'city' as column_name, count(*) filter (where "city" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'state' as column_name, count(*) filter (where "state" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'country' as column_name, count(*) filter (where "country" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'artistid' as column_name, count(*) filter (where "artistid" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'artist_name' as column_name, count(*) filter (where "artist_name" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
union all select 'setlists' as table_name, 'artist_slug' as column_name, count(*) filter (where "artist_slug" is null)::bigint as null_rows, count(*)::bigint as total_rows, null::boolean as passed from setlists
