CASE WHEN regexp_full_match($1, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*')
     THEN TRY_CAST(regexp_extract($1, '[+-]?[0-9]+') AS BIGINT) END
