-- Attendance after applying each requested user's final good response.
with parsed as (select *, coalesce(status_code = 200 and case when json_valid(body) then json_type(body) = 'OBJECT' and json_type(body, '$.data') = 'ARRAY' else false end, false) as good from attendance_responses),
fin as (select try_cast(uid as bigint) as uid, requested_at, body from parsed where good
        qualify row_number() over (partition by try_cast(uid as bigint) order by requested_at desc, response_id desc) = 1),
idx as (select uid, requested_at, body, unnest(range(json_array_length(body, '$.data')::bigint)) as i from fin),
recs as (select uid, requested_at, json_extract(body, '$.data[' || i || ']') as rec from idx)
select distinct on (uid, json_extract_string(rec, '$.showid'))
       uid, json_extract_string(rec, '$.showid') as showid, json_extract_string(rec, '$.username') as username,
       json_extract_string(rec, '$.showdate') as showdate, json_extract_string(rec, '$.venueid') as venueid,
       json_extract_string(rec, '$.venue') as venue, json_extract_string(rec, '$.city') as city,
       json_extract_string(rec, '$.state') as state, json_extract_string(rec, '$.artist_name') as artist_name,
       requested_at as loaded_at
from recs
