SELECT DISTINCT if(source = 'internal', 'missing_from_billing', 'missing_from_internal') AS status,
    user_id
FROM {{raw_rows}} AS own
WHERE NOT EXISTS (
    SELECT 1 FROM {{raw_rows}} AS other WHERE other.user_id = own.user_id
        AND other.source <> own.source
)
