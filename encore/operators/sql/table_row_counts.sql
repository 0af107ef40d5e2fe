-- Row count of every landed table.
select 'artists' as table_name, count(*)::bigint as row_count from artists
union all select 'venues', count(*) from venues
union all select 'songs', count(*) from songs
union all select 'shows', count(*) from shows
union all select 'setlists', count(*) from setlists
union all select 'users', count(*) from users
union all select 'user_attendance', count(*) from user_attendance
union all select 'attendance_responses', count(*) from attendance_responses
union all select 'sweep_log', count(*) from sweep_log
