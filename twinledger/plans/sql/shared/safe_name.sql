-- A sheet or header name as an identifier.
lower(regexp_replace(
    regexp_replace(
        regexp_replace({{stripped($1)}}, '[\t-\r\x{85}\pZ]+', '_', 'g'), '[^A-Za-z0-9_]', '', 'g'
    ),
    '\A([0-9_]|\z)', 't_\1'
))
