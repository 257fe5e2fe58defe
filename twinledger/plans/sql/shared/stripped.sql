-- A text without Unicode white space at either end.
regexp_replace($1, '\A[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g')
