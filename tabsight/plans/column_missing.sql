-- Missing values per column and table of the two business tables.
WITH m AS (
  SELECT 'retail_orders' AS table_name, 'order_id' AS column_name, 0 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("order_id" IS NULL)) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'order_date' AS column_name, 1 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("order_date" IS NULL)) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'region' AS column_name, 2 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("region" IS NULL)) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'channel' AS column_name, 3 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("channel" IS NULL)) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'customer_segment' AS column_name, 4 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("customer_segment" IS NULL)) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'product_category' AS column_name, 5 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("product_category" IS NULL)) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'customer_number' AS column_name, 6 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("customer_number" IS NULL)) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'units_sold' AS column_name, 7 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("units_sold" IS NULL)) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'revenue' AS column_name, 8 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("revenue" IS NULL OR isnan("revenue"))) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'cost' AS column_name, 9 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("cost" IS NULL OR isnan("cost"))) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'discount_pct' AS column_name, 10 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("discount_pct" IS NULL OR isnan("discount_pct"))) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'returned' AS column_name, 11 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("returned" IS NULL)) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'amount_text' AS column_name, 12 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("amount_text" IS NULL)) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'notes' AS column_name, 13 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("notes" IS NULL)) AS missing_count FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'loaded_at' AS column_name, 14 AS ordinal, count(*) AS row_count, 15 AS column_count, count(*) FILTER (WHERE ("loaded_at" IS NULL)) AS missing_count FROM retail_orders
  UNION ALL SELECT 'account_snapshots' AS table_name, 'customer_id' AS column_name, 0 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("customer_id" IS NULL)) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'snapshot_date' AS column_name, 1 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("snapshot_date" IS NULL)) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'company_size' AS column_name, 2 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("company_size" IS NULL)) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'region' AS column_name, 3 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("region" IS NULL)) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'acquisition_channel' AS column_name, 4 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("acquisition_channel" IS NULL)) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'plan' AS column_name, 5 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("plan" IS NULL)) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'monthly_revenue' AS column_name, 6 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("monthly_revenue" IS NULL OR isnan("monthly_revenue"))) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'product_usage_score' AS column_name, 7 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("product_usage_score" IS NULL OR isnan("product_usage_score"))) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'support_tickets' AS column_name, 8 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("support_tickets" IS NULL OR isnan("support_tickets"))) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'churned' AS column_name, 9 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("churned" IS NULL OR isnan("churned"))) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'signup_source' AS column_name, 10 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("signup_source" IS NULL)) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'sales_cycle_days' AS column_name, 11 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("sales_cycle_days" IS NULL OR isnan("sales_cycle_days"))) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'discount_percentage' AS column_name, 12 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("discount_percentage" IS NULL OR isnan("discount_percentage"))) AS missing_count FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'nps_score' AS column_name, 13 AS ordinal, count(*) AS row_count, 14 AS column_count, count(*) FILTER (WHERE ("nps_score" IS NULL OR isnan("nps_score"))) AS missing_count FROM account_snapshots
)
SELECT table_name, column_name, ordinal::INTEGER AS ordinal, row_count::BIGINT AS row_count, column_count::INTEGER AS column_count,
       missing_count::BIGINT AS missing_count,
       CASE WHEN row_count > 0 THEN round(missing_count * 100.0 / row_count, 2) ELSE 0 END AS missing_pct,
       (sum(missing_count) OVER (PARTITION BY table_name))::BIGINT AS table_missing_cells,
       round(sum(missing_count) OVER (PARTITION BY table_name) * 100.0 / (row_count * column_count), 2) AS table_missing_pct
FROM m
