-- Distinct numeric user ids, ascending.
select distinct uid::bigint as uid from users order by uid
