SELECT
    supplier_id,
    supplier_name,
    country,
    tier,
    category,
    CASE WHEN regexp_full_match(promised_lead_time_days, ' *[+-]?[0-9]+ *')
        THEN try_cast(promised_lead_time_days AS INTEGER) END AS promised_lead_time_days,
    CASE WHEN regexp_full_match(onboarded_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND onboarded_date >= '0001' THEN try_cast(onboarded_date AS DATE) END AS onboarded_date
FROM raw_suppliers
