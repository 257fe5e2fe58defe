SELECT * FROM {{published(compared_users)}}
