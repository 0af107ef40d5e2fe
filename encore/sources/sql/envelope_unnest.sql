-- One row per record of each good response.
with parsed as (select *, coalesce(status_code = 200 and case when json_valid(body) then json_type(body) = 'OBJECT' and json_type(body, '$.data') = 'ARRAY' else false end, false) as good from attendance_responses),
idx as (select response_id, uid, body, unnest(range(json_array_length(body, '$.data')::bigint)) as i from parsed where good),
recs as (select response_id, try_cast(uid as bigint) as request_uid, i::int as record_index,
                json_extract(body, '$.data[' || i || ']') as rec from idx)
select response_id, request_uid, record_index, json_extract_string(rec, '$.uid') as uid, json_extract_string(rec, '$.showid') as showid, json_extract_string(rec, '$.username') as username, json_extract_string(rec, '$.showdate') as showdate, json_extract_string(rec, '$.venueid') as venueid, json_extract_string(rec, '$.venue') as venue, json_extract_string(rec, '$.city') as city, json_extract_string(rec, '$.state') as state, json_extract_string(rec, '$.artist_name') as artist_name from recs
