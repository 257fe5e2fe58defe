WITH users AS {{compared_users}}
SELECT app.user_id, paid.user_id AS customer_id, plan,
    abs(epoch_us(app.activation_timestamp) - epoch_us(paid.payment_timestamp)) AS gap_us
FROM users AS app JOIN users AS paid USING (plan)
WHERE app.missing_in_billing AND paid.missing_in_internal AND gap_us <= 7200000000
    -- The built-in edit distance counts bytes, so every place is tried, in code points.
    AND list_bool_or([
        left(app.user_id, kept) = left(paid.user_id, kept) AND (
            substr(app.user_id, kept + 2) = substr(paid.user_id, kept + 2)
            OR substr(app.user_id, kept + 2) = substr(paid.user_id, kept + 1)
            OR substr(app.user_id, kept + 1) = substr(paid.user_id, kept + 2)
        )
        FOR kept IN range(length(app.user_id) + 1)
    ])
