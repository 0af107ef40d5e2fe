-- Attendance after two daily loads, the second continuing above the first one's greatest uid.
with mark as (select coalesce(max(uid::bigint), -1) as uid from users where loaded_at < timestamptz '2026-07-01 00:00:00+00' and uid::bigint >= 0),
visible as (
  select a.* replace (a.uid::bigint as uid), case when a.uid::bigint <= mark.uid then 1 else 2 end as run
  from user_attendance a, mark
  where a.uid::bigint >= 0 and (a.uid::bigint > mark.uid or a.loaded_at < timestamptz '2026-07-01 00:00:00+00')
),
listed as (
  select distinct u.uid::bigint as uid from users u, mark where u.uid::bigint > mark.uid or u.loaded_at < timestamptz '2026-07-01 00:00:00+00'
)
select distinct uid, showid, run::int as run, username, showdate, venueid, venue, city, state, artist_name, loaded_at
from visible semi join listed using (uid)
qualify loaded_at = max(loaded_at) over (partition by uid)
