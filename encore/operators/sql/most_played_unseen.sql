-- Each user beside all songs, less those they saw, the ten most played first.
with valid as (select showid::int as show_id, songid::int as song_id, showdate::date as show_date
               from setlists where artist_name = 'Quill Harbor' and not exclude::boolean),
songs as (select song_id, count(*) as times_played, max(show_date) as last_played_date from valid where song_id is not null group by song_id),
newest as (select uid, showid from user_attendance qualify loaded_at = max(loaded_at) over (partition by uid)),
seen as (select distinct n.uid, v.song_id from newest n join valid v on v.show_id = n.showid::int)
select u.uid::bigint as uid, (row_number() over (partition by u.uid order by times_played desc, song_id))::int as rank, song_id, times_played, last_played_date
from (select distinct uid from user_attendance) u cross join songs s anti join seen using (uid, song_id)
qualify rank <= 10
