-- Raw values the staging casts would reject.
select 'artists' as table_name, 'id' as column_name, "id" as row_key, "id" as value from artists where "id" is not null and not (regexp_full_match("id", '\s*[+-]?[0-9]+\s*') and try_cast(trim("id") as int) is not null)
union all select 'shows' as table_name, 'showid' as column_name, "showid" as row_key, "showid" as value from shows where "showid" is not null and not (regexp_full_match("showid", '\s*[+-]?[0-9]+\s*') and try_cast(trim("showid") as int) is not null)
union all select 'shows' as table_name, 'showyear' as column_name, "showid" as row_key, "showyear" as value from shows where "showyear" is not null and not (regexp_full_match("showyear", '\s*[+-]?[0-9]+\s*') and try_cast(trim("showyear") as int) is not null)
union all select 'shows' as table_name, 'showday' as column_name, "showid" as row_key, "showday" as value from shows where "showday" is not null and not (regexp_full_match("showday", '\s*[+-]?[0-9]+\s*') and try_cast(trim("showday") as int) is not null)
union all select 'shows' as table_name, 'artistid' as column_name, "showid" as row_key, "artistid" as value from shows where "artistid" is not null and not (regexp_full_match("artistid", '\s*[+-]?[0-9]+\s*') and try_cast(trim("artistid") as int) is not null)
union all select 'shows' as table_name, 'showmonth' as column_name, "showid" as row_key, "showmonth" as value from shows where "showmonth" is not null and not (regexp_full_match("showmonth", '\s*[+-]?[0-9]+\s*') and try_cast(trim("showmonth") as int) is not null)
union all select 'shows' as table_name, 'exclude_from_stats' as column_name, "showid" as row_key, "exclude_from_stats" as value from shows where "exclude_from_stats" is not null and not lower("exclude_from_stats") in ('0','1','true','false')
union all select 'shows' as table_name, 'showdate' as column_name, "showid" as row_key, "showdate" as value from shows where "showdate" is not null and not (regexp_full_match("showdate", '[0-9]{4}-[0-9]{2}-[0-9]{2}') and try_strptime("showdate", '%Y-%m-%d') is not null)
union all select 'songs' as table_name, 'last_played' as column_name, "songid" as row_key, "last_played" as value from songs where "last_played" is not null and not (regexp_full_match("last_played", '[0-9]{4}-[0-9]{2}-[0-9]{2}') and try_strptime("last_played", '%Y-%m-%d') is not null)
union all select 'venues' as table_name, 'venueid' as column_name, "venueid" as row_key, "venueid" as value from venues where "venueid" is not null and not (regexp_full_match("venueid", '\s*[+-]?[0-9]+\s*') and try_cast(trim("venueid") as int) is not null)
union all select 'setlists' as table_name, 'uniqueid' as column_name, "uniqueid" as row_key, "uniqueid" as value from setlists where "uniqueid" is not null and not (regexp_full_match("uniqueid", '\s*[+-]?[0-9]+\s*') and try_cast(trim("uniqueid") as int) is not null)
union all select 'setlists' as table_name, 'songid' as column_name, "uniqueid" as row_key, "songid" as value from setlists where "songid" is not null and not (regexp_full_match("songid", '\s*[+-]?[0-9]+\s*') and try_cast(trim("songid") as int) is not null)
union all select 'setlists' as table_name, 'showid' as column_name, "uniqueid" as row_key, "showid" as value from setlists where "showid" is not null and not (regexp_full_match("showid", '\s*[+-]?[0-9]+\s*') and try_cast(trim("showid") as int) is not null)
union all select 'setlists' as table_name, 'tourid' as column_name, "uniqueid" as row_key, "tourid" as value from setlists where "tourid" is not null and not (regexp_full_match("tourid", '\s*[+-]?[0-9]+\s*') and try_cast(trim("tourid") as int) is not null)
union all select 'setlists' as table_name, 'artistid' as column_name, "uniqueid" as row_key, "artistid" as value from setlists where "artistid" is not null and not (regexp_full_match("artistid", '\s*[+-]?[0-9]+\s*') and try_cast(trim("artistid") as int) is not null)
union all select 'setlists' as table_name, 'venueid' as column_name, "uniqueid" as row_key, "venueid" as value from setlists where "venueid" is not null and not (regexp_full_match("venueid", '\s*[+-]?[0-9]+\s*') and try_cast(trim("venueid") as int) is not null)
union all select 'setlists' as table_name, 'position' as column_name, "uniqueid" as row_key, "position" as value from setlists where "position" is not null and not (regexp_full_match("position", '\s*[+-]?[0-9]+\s*') and try_cast(trim("position") as int) is not null)
union all select 'setlists' as table_name, 'showdate' as column_name, "uniqueid" as row_key, "showdate" as value from setlists where "showdate" is not null and not (regexp_full_match("showdate", '[0-9]{4}-[0-9]{2}-[0-9]{2}') and try_strptime("showdate", '%Y-%m-%d') is not null)
union all select 'setlists' as table_name, 'isjamchart' as column_name, "uniqueid" as row_key, "isjamchart" as value from setlists where "isjamchart" is not null and not lower("isjamchart") in ('0','1','true','false')
union all select 'setlists' as table_name, 'is_original' as column_name, "uniqueid" as row_key, "is_original" as value from setlists where "is_original" is not null and not lower("is_original") in ('0','1','true','false')
union all select 'setlists' as table_name, 'exclude' as column_name, "uniqueid" as row_key, "exclude" as value from setlists where "exclude" is not null and not lower("exclude") in ('0','1','true','false')
