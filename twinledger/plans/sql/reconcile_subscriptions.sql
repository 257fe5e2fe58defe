SELECT * FROM {{published(compared_rows)}}
