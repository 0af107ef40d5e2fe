-- Row counts of the five replaced catalogue tables.
select 'artists' as table_name, count(*)::bigint as row_count from artists
union all select 'shows', count(*) from shows
union all select 'songs', count(*) from songs
union all select 'venues', count(*) from venues
union all select 'setlists', count(*) from setlists
