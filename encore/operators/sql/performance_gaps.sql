-- Each dated valid performance with the previous play date of its song and the show dates between.
with valid as (select uniqueid::int as unique_id, showid::int as show_id, showdate::date as show_date,
                      songid::int as song_id, song
               from setlists where artist_name = 'Quill Harbor' and not exclude::boolean),
dates as (select distinct show_date from valid where show_date is not null),
rows_ as (select * from valid where song_id is not null and show_date is not null),
prev as (select r.*, (select max(p.show_date) from rows_ p where p.song_id = r.song_id and p.show_date < r.show_date)
                     as previous_date
         from rows_ r)
select unique_id, show_id, show_date, song_id, song, previous_date,
       case when previous_date is null then null
            else (select count(*) from dates d where d.show_date > prev.previous_date and d.show_date <= prev.show_date)
       end as shows_since_previous
from prev
