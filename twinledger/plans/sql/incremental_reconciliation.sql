SELECT * FROM {{after_changes(reconcile_one_row_per_user)}}
