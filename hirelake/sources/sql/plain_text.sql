regexp_replace(regexp_replace(content, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g')
