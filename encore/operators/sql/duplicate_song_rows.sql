-- Song rows whose id is listed more than once, with the count.
select s.*, d.cnt from songs s
join (select songid, count(*)::bigint as cnt from songs where songid is not null group by songid having count(*) > 1) d
  on s.songid = d.songid
