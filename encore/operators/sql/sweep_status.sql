-- Per sweep status with the running last full sync.
with s as (
  select sweep_started_at, count(*)::bigint as chunks, sum(user_count)::bigint as users,
         max(chunk_end_uid) as watermark_uid, coalesce(bool_or(sweep_completed), false) as completed,
         max(case when sweep_completed then recorded_at end) as completed_at, max(recorded_at) as last_recorded_at
  from sweep_log group by sweep_started_at
)
select *, max(completed_at) over (order by sweep_started_at rows between unbounded preceding and current row) as last_full_sync_at
from s
