-- Responses that cannot deliver records.
with parsed as (select *, coalesce(status_code = 200 and case when json_valid(body) then json_type(body) = 'OBJECT' and json_type(body, '$.data') = 'ARRAY' else false end, false) as good from attendance_responses)
select response_id, uid, status_code, case when status_code <> 200 then 'status' else 'body' end as reason
from parsed where not good
