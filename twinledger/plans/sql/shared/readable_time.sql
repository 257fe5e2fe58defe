-- The time that a text spells, or null.
CASE WHEN regexp_full_match(
    $1, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?'
) AND $1 >= '1900' THEN try_cast($1 AS TIMESTAMP) END
