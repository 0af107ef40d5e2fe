-- User ids above mark 600 with the next mark.
with k as (select distinct uid::bigint as uid from users where uid::bigint > 600)
select uid, (select max(uid) from k) as next_mark from k
