-- Unique and not-null checks on the raw catalogue keys.
with r as (
  select 'artists' as table_name, 'id' as column_name,
         (select count(*) from (select id from artists where id is not null group by id having count(*) > 1)) as u,
         (select count(*) from artists where id is null) as n
  union all select 'shows', 'showid',
         (select count(*) from (select showid from shows where showid is not null group by showid having count(*) > 1)),
         (select count(*) from shows where showid is null)
  union all select 'venues', 'venueid',
         (select count(*) from (select venueid from venues where venueid is not null group by venueid having count(*) > 1)),
         (select count(*) from venues where venueid is null)
  union all select 'setlists', 'uniqueid',
         (select count(*) from (select uniqueid from setlists where uniqueid is not null group by uniqueid having count(*) > 1)),
         (select count(*) from setlists where uniqueid is null)
)
select table_name, column_name, 'unique' as check_name, u::bigint as failures, u = 0 as passed from r
union all
select table_name, column_name, 'not_null', n::bigint, n = 0 from r
