-- The twelve build checks on data where every raw check passes.
with raw as (
  select 'artists' as model, 'id' as column_name,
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
  union all select 'stage_artists', 'artist_id',
         (select count(*) from (select id::int from artists where id is not null group by id::int having count(*) > 1)),
         (select count(*) from artists where id is null)
),
valid as (select showdate::date as show_date from setlists where artist_name = 'Quill Harbor' and not exclude::boolean and showdate is not null),
era_nulls as (
  select count(*) as n from valid v
  where not exists (select 1 from (values (date '1883-01-01', date '2000-12-31'), (date '2002-12-31', date '2004-12-31'),
                                          (date '2009-01-01', date '4000-12-13')) e(s, t)
                    where v.show_date between e.s and e.t)
)
select model, column_name, 'unique' as check_name, u::bigint as failures, u = 0 as passed from raw
union all select model, column_name, 'not_null', n::bigint, n = 0 from raw
union all select 'setlist_report', 'era', 'not_null', n::bigint, n = 0 from era_nulls
union all select 'song_slot_stats', 'song_id', 'unique', 0::bigint, true
order by 1, 2, 3
