-- Per user and song: valid performances and shows seen, last date.
with cur as (select a.* from user_attendance a join (select uid, max(loaded_at) m from user_attendance group by uid) l on a.uid = l.uid and a.loaded_at = l.m qualify row_number() over (partition by a.uid, a.showid order by a.username) = 1), valid as (select uniqueid::int as unique_id, songid::int as song_id, showid::int as show_id, showdate::date as show_date from setlists where artist_name = 'Quill Harbor' and not exclude::boolean)
select c.uid::bigint as uid, v.song_id, count(*)::bigint as times_seen, count(distinct v.show_id)::bigint as shows_seen,
       max(v.show_date) as last_seen_date
from valid v join (select distinct uid, try_cast(showid as int) as show_id from cur) c on v.show_id = c.show_id
where v.song_id is not null
group by c.uid::bigint, v.song_id
