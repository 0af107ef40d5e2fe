-- The sweep log, every row once.
select * from sweep_log
