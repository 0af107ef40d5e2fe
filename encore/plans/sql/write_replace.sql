-- The setlists snapshot, once.
select * from setlists
