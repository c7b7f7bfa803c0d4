-- Numeric summary (population std, bias-adjusted skew) of the integer and double columns.
SELECT table_name, column_name, n::BIGINT AS n, min_value, max_value, mean, median, std,
       CASE WHEN n >= 3 AND std > 0 THEN skew END AS skew, all_integral
FROM (
  SELECT 'retail_orders' AS table_name, 'units_sold' AS column_name, count("units_sold") FILTER (WHERE "units_sold" IS NOT NULL) AS n, min("units_sold") FILTER (WHERE "units_sold" IS NOT NULL)::DOUBLE AS min_value, max("units_sold") FILTER (WHERE "units_sold" IS NOT NULL)::DOUBLE AS max_value, avg("units_sold") FILTER (WHERE "units_sold" IS NOT NULL)::DOUBLE AS mean, quantile_cont("units_sold", 0.5) FILTER (WHERE "units_sold" IS NOT NULL)::DOUBLE AS median, stddev_pop("units_sold") FILTER (WHERE "units_sold" IS NOT NULL)::DOUBLE AS std, skewness("units_sold") FILTER (WHERE "units_sold" IS NOT NULL)::DOUBLE AS skew, bool_and("units_sold" = floor("units_sold")) FILTER (WHERE "units_sold" IS NOT NULL) AS all_integral FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'revenue' AS column_name, count("revenue") FILTER (WHERE "revenue" IS NOT NULL AND NOT isnan("revenue")) AS n, min("revenue") FILTER (WHERE "revenue" IS NOT NULL AND NOT isnan("revenue"))::DOUBLE AS min_value, max("revenue") FILTER (WHERE "revenue" IS NOT NULL AND NOT isnan("revenue"))::DOUBLE AS max_value, avg("revenue") FILTER (WHERE "revenue" IS NOT NULL AND NOT isnan("revenue"))::DOUBLE AS mean, quantile_cont("revenue", 0.5) FILTER (WHERE "revenue" IS NOT NULL AND NOT isnan("revenue"))::DOUBLE AS median, stddev_pop("revenue") FILTER (WHERE "revenue" IS NOT NULL AND NOT isnan("revenue"))::DOUBLE AS std, skewness("revenue") FILTER (WHERE "revenue" IS NOT NULL AND NOT isnan("revenue"))::DOUBLE AS skew, bool_and("revenue" = floor("revenue")) FILTER (WHERE "revenue" IS NOT NULL AND NOT isnan("revenue")) AS all_integral FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'cost' AS column_name, count("cost") FILTER (WHERE "cost" IS NOT NULL AND NOT isnan("cost")) AS n, min("cost") FILTER (WHERE "cost" IS NOT NULL AND NOT isnan("cost"))::DOUBLE AS min_value, max("cost") FILTER (WHERE "cost" IS NOT NULL AND NOT isnan("cost"))::DOUBLE AS max_value, avg("cost") FILTER (WHERE "cost" IS NOT NULL AND NOT isnan("cost"))::DOUBLE AS mean, quantile_cont("cost", 0.5) FILTER (WHERE "cost" IS NOT NULL AND NOT isnan("cost"))::DOUBLE AS median, stddev_pop("cost") FILTER (WHERE "cost" IS NOT NULL AND NOT isnan("cost"))::DOUBLE AS std, skewness("cost") FILTER (WHERE "cost" IS NOT NULL AND NOT isnan("cost"))::DOUBLE AS skew, bool_and("cost" = floor("cost")) FILTER (WHERE "cost" IS NOT NULL AND NOT isnan("cost")) AS all_integral FROM retail_orders
  UNION ALL SELECT 'retail_orders' AS table_name, 'discount_pct' AS column_name, count("discount_pct") FILTER (WHERE "discount_pct" IS NOT NULL AND NOT isnan("discount_pct")) AS n, min("discount_pct") FILTER (WHERE "discount_pct" IS NOT NULL AND NOT isnan("discount_pct"))::DOUBLE AS min_value, max("discount_pct") FILTER (WHERE "discount_pct" IS NOT NULL AND NOT isnan("discount_pct"))::DOUBLE AS max_value, avg("discount_pct") FILTER (WHERE "discount_pct" IS NOT NULL AND NOT isnan("discount_pct"))::DOUBLE AS mean, quantile_cont("discount_pct", 0.5) FILTER (WHERE "discount_pct" IS NOT NULL AND NOT isnan("discount_pct"))::DOUBLE AS median, stddev_pop("discount_pct") FILTER (WHERE "discount_pct" IS NOT NULL AND NOT isnan("discount_pct"))::DOUBLE AS std, skewness("discount_pct") FILTER (WHERE "discount_pct" IS NOT NULL AND NOT isnan("discount_pct"))::DOUBLE AS skew, bool_and("discount_pct" = floor("discount_pct")) FILTER (WHERE "discount_pct" IS NOT NULL AND NOT isnan("discount_pct")) AS all_integral FROM retail_orders
  UNION ALL SELECT 'account_snapshots' AS table_name, 'monthly_revenue' AS column_name, count("monthly_revenue") FILTER (WHERE "monthly_revenue" IS NOT NULL AND NOT isnan("monthly_revenue")) AS n, min("monthly_revenue") FILTER (WHERE "monthly_revenue" IS NOT NULL AND NOT isnan("monthly_revenue"))::DOUBLE AS min_value, max("monthly_revenue") FILTER (WHERE "monthly_revenue" IS NOT NULL AND NOT isnan("monthly_revenue"))::DOUBLE AS max_value, avg("monthly_revenue") FILTER (WHERE "monthly_revenue" IS NOT NULL AND NOT isnan("monthly_revenue"))::DOUBLE AS mean, quantile_cont("monthly_revenue", 0.5) FILTER (WHERE "monthly_revenue" IS NOT NULL AND NOT isnan("monthly_revenue"))::DOUBLE AS median, stddev_pop("monthly_revenue") FILTER (WHERE "monthly_revenue" IS NOT NULL AND NOT isnan("monthly_revenue"))::DOUBLE AS std, skewness("monthly_revenue") FILTER (WHERE "monthly_revenue" IS NOT NULL AND NOT isnan("monthly_revenue"))::DOUBLE AS skew, bool_and("monthly_revenue" = floor("monthly_revenue")) FILTER (WHERE "monthly_revenue" IS NOT NULL AND NOT isnan("monthly_revenue")) AS all_integral FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'product_usage_score' AS column_name, count("product_usage_score") FILTER (WHERE "product_usage_score" IS NOT NULL AND NOT isnan("product_usage_score")) AS n, min("product_usage_score") FILTER (WHERE "product_usage_score" IS NOT NULL AND NOT isnan("product_usage_score"))::DOUBLE AS min_value, max("product_usage_score") FILTER (WHERE "product_usage_score" IS NOT NULL AND NOT isnan("product_usage_score"))::DOUBLE AS max_value, avg("product_usage_score") FILTER (WHERE "product_usage_score" IS NOT NULL AND NOT isnan("product_usage_score"))::DOUBLE AS mean, quantile_cont("product_usage_score", 0.5) FILTER (WHERE "product_usage_score" IS NOT NULL AND NOT isnan("product_usage_score"))::DOUBLE AS median, stddev_pop("product_usage_score") FILTER (WHERE "product_usage_score" IS NOT NULL AND NOT isnan("product_usage_score"))::DOUBLE AS std, skewness("product_usage_score") FILTER (WHERE "product_usage_score" IS NOT NULL AND NOT isnan("product_usage_score"))::DOUBLE AS skew, bool_and("product_usage_score" = floor("product_usage_score")) FILTER (WHERE "product_usage_score" IS NOT NULL AND NOT isnan("product_usage_score")) AS all_integral FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'support_tickets' AS column_name, count("support_tickets") FILTER (WHERE "support_tickets" IS NOT NULL AND NOT isnan("support_tickets")) AS n, min("support_tickets") FILTER (WHERE "support_tickets" IS NOT NULL AND NOT isnan("support_tickets"))::DOUBLE AS min_value, max("support_tickets") FILTER (WHERE "support_tickets" IS NOT NULL AND NOT isnan("support_tickets"))::DOUBLE AS max_value, avg("support_tickets") FILTER (WHERE "support_tickets" IS NOT NULL AND NOT isnan("support_tickets"))::DOUBLE AS mean, quantile_cont("support_tickets", 0.5) FILTER (WHERE "support_tickets" IS NOT NULL AND NOT isnan("support_tickets"))::DOUBLE AS median, stddev_pop("support_tickets") FILTER (WHERE "support_tickets" IS NOT NULL AND NOT isnan("support_tickets"))::DOUBLE AS std, skewness("support_tickets") FILTER (WHERE "support_tickets" IS NOT NULL AND NOT isnan("support_tickets"))::DOUBLE AS skew, bool_and("support_tickets" = floor("support_tickets")) FILTER (WHERE "support_tickets" IS NOT NULL AND NOT isnan("support_tickets")) AS all_integral FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'churned' AS column_name, count("churned") FILTER (WHERE "churned" IS NOT NULL AND NOT isnan("churned")) AS n, min("churned") FILTER (WHERE "churned" IS NOT NULL AND NOT isnan("churned"))::DOUBLE AS min_value, max("churned") FILTER (WHERE "churned" IS NOT NULL AND NOT isnan("churned"))::DOUBLE AS max_value, avg("churned") FILTER (WHERE "churned" IS NOT NULL AND NOT isnan("churned"))::DOUBLE AS mean, quantile_cont("churned", 0.5) FILTER (WHERE "churned" IS NOT NULL AND NOT isnan("churned"))::DOUBLE AS median, stddev_pop("churned") FILTER (WHERE "churned" IS NOT NULL AND NOT isnan("churned"))::DOUBLE AS std, skewness("churned") FILTER (WHERE "churned" IS NOT NULL AND NOT isnan("churned"))::DOUBLE AS skew, bool_and("churned" = floor("churned")) FILTER (WHERE "churned" IS NOT NULL AND NOT isnan("churned")) AS all_integral FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'sales_cycle_days' AS column_name, count("sales_cycle_days") FILTER (WHERE "sales_cycle_days" IS NOT NULL AND NOT isnan("sales_cycle_days")) AS n, min("sales_cycle_days") FILTER (WHERE "sales_cycle_days" IS NOT NULL AND NOT isnan("sales_cycle_days"))::DOUBLE AS min_value, max("sales_cycle_days") FILTER (WHERE "sales_cycle_days" IS NOT NULL AND NOT isnan("sales_cycle_days"))::DOUBLE AS max_value, avg("sales_cycle_days") FILTER (WHERE "sales_cycle_days" IS NOT NULL AND NOT isnan("sales_cycle_days"))::DOUBLE AS mean, quantile_cont("sales_cycle_days", 0.5) FILTER (WHERE "sales_cycle_days" IS NOT NULL AND NOT isnan("sales_cycle_days"))::DOUBLE AS median, stddev_pop("sales_cycle_days") FILTER (WHERE "sales_cycle_days" IS NOT NULL AND NOT isnan("sales_cycle_days"))::DOUBLE AS std, skewness("sales_cycle_days") FILTER (WHERE "sales_cycle_days" IS NOT NULL AND NOT isnan("sales_cycle_days"))::DOUBLE AS skew, bool_and("sales_cycle_days" = floor("sales_cycle_days")) FILTER (WHERE "sales_cycle_days" IS NOT NULL AND NOT isnan("sales_cycle_days")) AS all_integral FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'discount_percentage' AS column_name, count("discount_percentage") FILTER (WHERE "discount_percentage" IS NOT NULL AND NOT isnan("discount_percentage")) AS n, min("discount_percentage") FILTER (WHERE "discount_percentage" IS NOT NULL AND NOT isnan("discount_percentage"))::DOUBLE AS min_value, max("discount_percentage") FILTER (WHERE "discount_percentage" IS NOT NULL AND NOT isnan("discount_percentage"))::DOUBLE AS max_value, avg("discount_percentage") FILTER (WHERE "discount_percentage" IS NOT NULL AND NOT isnan("discount_percentage"))::DOUBLE AS mean, quantile_cont("discount_percentage", 0.5) FILTER (WHERE "discount_percentage" IS NOT NULL AND NOT isnan("discount_percentage"))::DOUBLE AS median, stddev_pop("discount_percentage") FILTER (WHERE "discount_percentage" IS NOT NULL AND NOT isnan("discount_percentage"))::DOUBLE AS std, skewness("discount_percentage") FILTER (WHERE "discount_percentage" IS NOT NULL AND NOT isnan("discount_percentage"))::DOUBLE AS skew, bool_and("discount_percentage" = floor("discount_percentage")) FILTER (WHERE "discount_percentage" IS NOT NULL AND NOT isnan("discount_percentage")) AS all_integral FROM account_snapshots
  UNION ALL SELECT 'account_snapshots' AS table_name, 'nps_score' AS column_name, count("nps_score") FILTER (WHERE "nps_score" IS NOT NULL AND NOT isnan("nps_score")) AS n, min("nps_score") FILTER (WHERE "nps_score" IS NOT NULL AND NOT isnan("nps_score"))::DOUBLE AS min_value, max("nps_score") FILTER (WHERE "nps_score" IS NOT NULL AND NOT isnan("nps_score"))::DOUBLE AS max_value, avg("nps_score") FILTER (WHERE "nps_score" IS NOT NULL AND NOT isnan("nps_score"))::DOUBLE AS mean, quantile_cont("nps_score", 0.5) FILTER (WHERE "nps_score" IS NOT NULL AND NOT isnan("nps_score"))::DOUBLE AS median, stddev_pop("nps_score") FILTER (WHERE "nps_score" IS NOT NULL AND NOT isnan("nps_score"))::DOUBLE AS std, skewness("nps_score") FILTER (WHERE "nps_score" IS NOT NULL AND NOT isnan("nps_score"))::DOUBLE AS skew, bool_and("nps_score" = floor("nps_score")) FILTER (WHERE "nps_score" IS NOT NULL AND NOT isnan("nps_score")) AS all_integral FROM account_snapshots
) s
