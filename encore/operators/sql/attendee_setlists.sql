-- Raw setlist rows left-joined to current attendance on show and artist.
with cur as (select a.* from user_attendance a join (select uid, max(loaded_at) m from user_attendance group by uid) l on a.uid = l.uid and a.loaded_at = l.m qualify row_number() over (partition by a.uid, a.showid order by a.username) = 1)
select s.showid, s.showdate, s.songid, s.position, s."set", s.tourname, s.tourwhen, s.artist_name, s.song,
       c.uid, c.username, c.venueid, c.venue, c.city, c.state
from setlists s left join cur c on s.showid = c.showid and s.artist_name = c.artist_name
