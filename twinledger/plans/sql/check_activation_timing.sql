SELECT user_id, activation_speed, activation_timeliness
FROM {{compared_rows}}
WHERE (activation_speed, activation_timeliness) <> ('same_day_activate', 'reasonable_timeline')
