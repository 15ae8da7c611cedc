lower(trim(regexp_replace($1, '[ \t\n\v\f\r]+', ' ', 'g'), ' '))
