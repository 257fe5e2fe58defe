-- Each identified user's last change in each feed, deletes included.
SELECT * FROM {{changes}}
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, user_id ORDER BY changed_at DESC,
    change_id DESC) = 1
