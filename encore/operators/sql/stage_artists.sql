-- Staged artists.
select id::int as artist_id, artist, slug from artists
