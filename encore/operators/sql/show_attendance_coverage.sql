-- Attendees per show beside the users synced after its date.
with synced as (select uid, (max(loaded_at) at time zone 'UTC')::date as day from users group by uid),
newest as (select uid, max(loaded_at) as loaded_at from user_attendance group by uid),
seen as (select showid, count(distinct uid) as n from user_attendance semi join newest using (uid, loaded_at) group by showid)
select s.showid, s.showdate::date as show_date, coalesce(seen.n, 0)::bigint as attendees,
       case when s.showdate is not null then (select count(*) from synced where day > s.showdate::date) end::bigint as users_synced_since,
       (select count(*) from synced)::bigint as users_total,
       (select max(recorded_at) from sweep_log where sweep_completed) as last_full_synced_at
from shows s left join seen using (showid)
