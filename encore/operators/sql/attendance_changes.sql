-- Shows added and removed by each fetch against the user's previous fetch.
with f as (select distinct uid::bigint as uid, loaded_at from user_attendance),
fp as (select uid, loaded_at, lag(loaded_at) over (partition by uid order by loaded_at) as prev_at from f),
s as (select uid::bigint as uid, loaded_at, showid, any_value(showdate) as showdate from user_attendance group by all),
added as (
  select s.uid, s.loaded_at, s.showid, 'added' as change, s.showdate
  from s join fp on s.uid = fp.uid and s.loaded_at = fp.loaded_at
  where not exists (select 1 from s p where p.uid = s.uid and p.loaded_at = fp.prev_at and p.showid = s.showid)
),
removed as (
  select fp.uid, fp.loaded_at, p.showid, 'removed' as change, p.showdate
  from fp join s p on p.uid = fp.uid and p.loaded_at = fp.prev_at
  where not exists (select 1 from s where s.uid = fp.uid and s.loaded_at = fp.loaded_at and s.showid = p.showid)
)
select * from added union all select * from removed
