SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (VALUES
    ('stg_orders', 'approved_at', 'assertion',
     (SELECT count(*) FROM assert_approved_after_purchased)),
    ('fact_sales', 'total_amount', 'assertion',
     (SELECT count(*) FROM fact_sales WHERE total_amount <> price + freight_value)),
    ('fact_sales', 'dates', 'assertion',
     (SELECT count(DISTINCT date_day)
      FROM (SELECT unnest([purchased_date, delivered_date, estimated_delivery_date]) AS date_day
            FROM fact_sales)
      ANTI JOIN dim_date USING (date_day)))
) AS checks(model, column_name, kind, failures)
