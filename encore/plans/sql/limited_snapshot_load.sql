-- Row counts of the five tables replaced by at most 50 rows each.
select 'artists' as table_name, least(50, count(*))::bigint as row_count from artists
union all select 'shows', least(50, count(*)) from shows
union all select 'songs', least(50, count(*)) from songs
union all select 'venues', least(50, count(*)) from venues
union all select 'setlists', least(50, count(*)) from setlists
