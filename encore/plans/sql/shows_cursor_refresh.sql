-- Shows edited after 2026-01-01 00:00:00.
select * from shows where try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') > timestamp '2026-01-01 00:00:00'
