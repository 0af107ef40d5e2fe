-- Expected attendees of the shows of the last year, from how late earlier marks came in.
with bounds as (select min(loaded_at)::date as b, max(loaded_at)::date as e from user_attendance),
marks as (select showid, min(loaded_at)::date as known from user_attendance group by uid, showid),
dated as (select showid, try_cast(showdate as date) as show_date from shows),
delays as (select greatest(known - show_date, 0) as delay from marks join dated using (showid), bounds
           where show_date between b and e - 365 and known - show_date <= 365)
select s.showid, s.show_date, (e - s.show_date)::int as age_days, a.n as attendees, k.share as known_share, a.n / nullif(k.share, 0) as expected_attendees
from dated s, bounds,
     lateral (select count(*) as n from marks m where m.showid = s.showid) a,
     lateral (select count(*) filter (delay <= e - s.show_date) / nullif(count(*), 0) as share from delays) k
where s.show_date > e - 365 and s.show_date <= e
