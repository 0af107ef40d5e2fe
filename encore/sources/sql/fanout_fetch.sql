-- Per requested user: attempts, final good response, outcome, record count.
with parsed as (select *, coalesce(status_code = 200 and case when json_valid(body) then json_type(body) = 'OBJECT' and json_type(body, '$.data') = 'ARRAY' else false end, false) as good from attendance_responses),
att as (select try_cast(uid as bigint) as uid, count(*)::bigint as attempts from parsed group by 1),
fin as (select try_cast(uid as bigint) as uid, response_id, json_array_length(body, '$.data') as n
        from parsed where good
        qualify row_number() over (partition by try_cast(uid as bigint) order by requested_at desc, response_id desc) = 1)
select a.uid, a.attempts, f.response_id as final_response_id,
       case when f.response_id is null then 'failed' when f.n > 0 then 'ok' else 'empty' end as outcome,
       f.n::bigint as record_count
from att a left join fin f on a.uid is not distinct from f.uid
