-- Current attendance with numeric uid.
with cur as (select a.* from user_attendance a join (select uid, max(loaded_at) m from user_attendance group by uid) l on a.uid = l.uid and a.loaded_at = l.m qualify row_number() over (partition by a.uid, a.showid order by a.username) = 1)
select uid::bigint as uid, showid, username, showdate, venueid, venue, city, state, artist_name, loaded_at from cur
