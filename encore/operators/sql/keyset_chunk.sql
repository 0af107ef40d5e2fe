-- The 500 smallest user ids above watermark 600 and whether they are the last chunk.
with k as (select distinct uid::bigint as uid from users where uid::bigint > 600)
select uid, (select count(*) from k) <= 500 as is_final from k order by uid limit 500
