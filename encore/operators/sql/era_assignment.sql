-- Valid dates with their era.
with valid as (select uniqueid::int as unique_id, songid::int as song_id, showid::int as show_id, tourid::int as tour_id, artistid::int as artist_id, venueid::int as venue_id, song, position::int as position, "set" as _set, tourname as tour_name, tourwhen as tour_when, venue, city, state, country, showdate::date as show_date, showyear, setlistnotes, artist_name, isjamchart::boolean as is_jame_chart, soundcheck as sound_check_songs, is_original::boolean as is_original, exclude::boolean as is_excluded, gap, transition, tracktime, nickname, isreprise as is_reprise, meta, jamchart_description, reviews, artist_slug, permalink, trans_mark, isjam as is_jam, footnote, slug, 1::int as row_count from setlists where artist_name = 'Quill Harbor' and not exclude::boolean), eras as (select * from (values ('1.0', date '1883-01-01', date '2000-12-31'), ('2.0', date '2002-12-31', date '2004-12-31'), ('3.0', date '2009-01-01', null::date)) t(era, start_date, end_date))
select d.show_date, e.era
from (select distinct show_date from valid where show_date is not null) d
left join eras e on d.show_date between e.start_date and coalesce(e.end_date, date '4000-12-13')
