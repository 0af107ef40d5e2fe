-- The 100 lowest user ids.
select distinct uid::bigint as uid from users order by uid limit 100
