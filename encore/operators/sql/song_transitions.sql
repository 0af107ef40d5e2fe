-- Songs that follow each other within a set.
with played as (
  select showid::int as show_id, "set" as part, position::int as place, songid::int as song_id, showdate::date as day
  from setlists where artist_name = 'Quill Harbor' and not exclude::boolean and songid is not null
)
select a.song_id, b.song_id as next_song_id, count(*)::bigint as times,
       count(*) / sum(count(*)) over (partition by a.song_id) as share, max(greatest(a.day, b.day)) as last_date
from played a join played b on a.show_id = b.show_id and a.part = b.part and b.place = a.place + 1
group by a.song_id, b.song_id
