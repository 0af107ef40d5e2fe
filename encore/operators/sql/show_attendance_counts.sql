-- Distinct current attendees per show.
with cur as (select a.* from user_attendance a join (select uid, max(loaded_at) m from user_attendance group by uid) l on a.uid = l.uid and a.loaded_at = l.m qualify row_number() over (partition by a.uid, a.showid order by a.username) = 1)
select s.showid, s.showdate::date as show_date, s.artist_name, s.venue,
       (select count(distinct c.uid) from cur c where c.showid = s.showid)::bigint as attendees
from shows s
