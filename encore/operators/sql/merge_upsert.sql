-- One row per uid: its newest listing.
select uid::bigint as uid, username, date_joined, loaded_at
from users qualify row_number() over (partition by uid::bigint order by loaded_at desc) = 1
