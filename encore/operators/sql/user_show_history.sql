-- Per user: shows, first and last date, headline shows.
with cur as (select a.* from user_attendance a join (select uid, max(loaded_at) m from user_attendance group by uid) l on a.uid = l.uid and a.loaded_at = l.m qualify row_number() over (partition by a.uid, a.showid order by a.username) = 1)
select uid::bigint as uid, count(distinct showid)::bigint as shows, min(try_cast(showdate as date)) as first_show_date,
       max(try_cast(showdate as date)) as last_show_date,
       count(distinct case when artist_name = 'Quill Harbor' then showid end)::bigint as headline_shows
from cur group by uid::bigint
