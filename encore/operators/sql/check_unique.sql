-- Repeated non-NULL values of the probed key columns.
select 'artists' as table_name, 'id' as column_name, id as value, count(*)::bigint as occurrences from artists where id is not null group by id having count(*) > 1
union all select 'shows', 'showid', showid, count(*) from shows where showid is not null group by showid having count(*) > 1
union all select 'venues', 'venueid', venueid, count(*) from venues where venueid is not null group by venueid having count(*) > 1
union all select 'setlists', 'uniqueid', uniqueid, count(*) from setlists where uniqueid is not null group by uniqueid having count(*) > 1
union all select 'songs', 'songid', songid, count(*) from songs where songid is not null group by songid having count(*) > 1
union all select 'users', 'uid', uid, count(*) from users where uid is not null group by uid having count(*) > 1
