"""Reference DuckDB queries over the input tables. Tests compare the retail jobs' output with their results."""

MART_SQL = """
SELECT c_customer_sk AS id, c_customer_id AS customer_id, c_first_name AS first_name, c_last_name AS last_name,
       ss_item_sk AS item_id, ss_sold_date_sk AS sold_sk, ss_sold_time_sk AS sold_time_sk, ss_quantity AS quantity,
       ss_sales_price AS price, ss_ticket_number AS ticket_no, d_date AS date,
       i_product_name AS product_name, i_category AS category, i_class AS product_class
FROM store_sales
JOIN retail_customer ON ss_customer_sk = c_customer_sk
JOIN date_dim ON ss_sold_date_sk = d_date_sk
JOIN retail_item ON ss_item_sk = i_item_sk
"""

_WITH_MART = f"WITH mart AS ({MART_SQL})"

_UPDATED_DIMENSION_TEMPLATE = """(
    SELECT * EXCLUDE (round_no, update_seq) FROM (FROM {0} UNION ALL BY NAME FROM {1})
    QUALIFY row_number() OVER (PARTITION BY {2} ORDER BY round_no DESC NULLS LAST, update_seq DESC) = 1
)"""

REFRESHED_MART_SQL = MART_SQL.replace(
    "retail_customer",
    _UPDATED_DIMENSION_TEMPLATE.format(
        "retail_customer", "customer_updates", "c_customer_sk"
    ),
).replace(
    "retail_item",
    _UPDATED_DIMENSION_TEMPLATE.format("retail_item", "item_updates", "i_item_sk"),
)

DAILY_SALES_SQL = f"""{_WITH_MART}
SELECT date, sum(price)::DECIMAL(28, 2) AS total_price,
       count(item_id) AS count_products, count(customer_id) AS count_customers
FROM mart GROUP BY ALL ORDER BY date
"""

DAILY_CATEGORY_SALES_SQL = f"""{_WITH_MART}
SELECT date, category, sum(price)::DECIMAL(28, 2) AS total_price,
       count(item_id) AS count_products, count(customer_id) AS count_customers
FROM mart GROUP BY ALL
"""

CUSTOMER_SPEND_SQL = f"""{_WITH_MART}
SELECT customer_id, first_name, sum(price)::DECIMAL(28, 2) AS total_price FROM mart GROUP BY ALL
"""

CATEGORY_COUNTS_SQL = f"""{_WITH_MART}
SELECT count(*) AS products_count, category FROM mart GROUP BY ALL ORDER BY products_count
"""

SORTED_EXTRACT_SQL = f"""{_WITH_MART}
SELECT customer_id, first_name, last_name, item_id, sold_sk, price, date, product_name FROM mart ORDER BY date
"""

_DATE_LOOKUP_PREFIX = (
    f"{_WITH_MART} SELECT date, price, item_id, customer_id FROM mart WHERE date ="
)
OCTOBER_DAY_SALES_SQL = f"{_DATE_LOOKUP_PREFIX} DATE '2000-10-15'"
DECEMBER_DAY_SALES_SQL = f"{_DATE_LOOKUP_PREFIX} DATE '2000-12-27'"

PURGED_MART_SQL = f"""{_WITH_MART}
SELECT * FROM mart WHERE date >= DATE '2000-01-01' AND (price IS NULL OR price > 0)
"""

CAPPED_BUILD_COUNTS_SQL = f"""{_WITH_MART},
builds AS (
    SELECT 'standard' AS build_name, 1000000000::BIGINT AS row_cap, count(*) AS joined_rows FROM mart
    UNION ALL SELECT 'half', count(*) // 2, count(*) FROM mart
)
SELECT *, least(row_cap, joined_rows) AS stored_rows FROM builds
"""

OUTPUT_TOTALS_SQL = f"""{_WITH_MART}
SELECT unnest(['mart', 'extract']) AS output_name, count(*) AS row_count, sum(price) AS total_price FROM mart
UNION ALL SELECT unnest(['daily_before', 'daily_after']), count(DISTINCT date), sum(price) FROM mart
UNION ALL SELECT 'customer_spend', count(DISTINCT (customer_id, first_name)), sum(price) FROM mart
UNION ALL SELECT 'lookup_before', count(*), sum(price) FROM mart WHERE date = DATE '2000-10-15'
UNION ALL SELECT 'lookup_after', count(*), sum(price) FROM mart WHERE date = DATE '2000-12-27'
"""

EXTRACT_DELIVERIES_SQL = f"""{_WITH_MART}
SELECT unnest([1, 2]) AS request_no, date, count(*) AS row_count, sum(price)::DECIMAL(28, 2) AS total_price
FROM mart GROUP BY date
"""

JOIN_LOSSES_SQL = """
SELECT CASE WHEN ss_customer_sk IS NULL THEN 'null'
            WHEN ss_customer_sk IN (SELECT c_customer_sk FROM retail_customer) THEN 'ok'
            ELSE 'unknown' END AS customer_state,
       CASE WHEN ss_sold_date_sk IS NULL THEN 'null'
            WHEN ss_sold_date_sk IN (SELECT d_date_sk FROM date_dim) THEN 'ok' ELSE 'unknown' END AS date_state,
       CASE WHEN ss_item_sk IS NULL THEN 'null'
            WHEN ss_item_sk IN (SELECT i_item_sk FROM retail_item) THEN 'ok' ELSE 'unknown' END AS item_state,
       count(*) AS row_count, sum(ss_sales_price)::DECIMAL(28, 2) AS total_price
FROM store_sales GROUP BY 1, 2, 3
"""

DISTINCT_REACH_SQL = f"""{_WITH_MART}
SELECT date, count(DISTINCT id) AS customers, count(DISTINCT item_id) AS products, count(DISTINCT ticket_no) AS tickets,
       count(DISTINCT id) FILTER (date = first_date) AS new_customers,
       sum(quantity * price::DECIMAL(38, 2))::DECIMAL(38, 2) AS revenue
FROM (SELECT *, min(date) OVER (PARTITION BY id) AS first_date FROM mart) GROUP BY ALL
"""

CATEGORY_ROLLUP_SQL = f"""{_WITH_MART}
SELECT (3 - grouping(sales_month) - grouping(category) - grouping(product_class))::INTEGER AS depth,
       sales_month, category, product_class, count(*) AS row_count, sum(quantity)::BIGINT AS units,
       sum(quantity * price::DECIMAL(38, 2))::DECIMAL(38, 2) AS revenue
FROM (SELECT *, date_trunc('month', date)::DATE AS sales_month FROM mart)
GROUP BY ROLLUP (sales_month, category, product_class) HAVING count(*) > 0
"""

TOP_PRODUCTS_SQL = f"""{_WITH_MART},
totals AS (
    SELECT year(date)::INTEGER AS sales_year, category, item_id, product_name, sum(price)::DECIMAL(28, 2) AS total_price
    FROM mart WHERE price IS NOT NULL GROUP BY ALL
)
SELECT sales_year, category,
       row_number() OVER (PARTITION BY sales_year, category ORDER BY total_price DESC, item_id)::INTEGER AS item_rank,
       item_id, product_name, total_price
FROM totals QUALIFY item_rank <= 10
"""

CUSTOMER_ACTIVITY_SQL = f"""{_WITH_MART}
SELECT id, (SELECT max(date) FROM mart) - max(date) AS recency_days, count(DISTINCT ticket_no) AS tickets,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS total_price
FROM mart GROUP BY id
"""

RFM_SCORES_SQL = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY tickets) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_price) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM ({CUSTOMER_ACTIVITY_SQL})
"""

COHORT_RETENTION_SQL = f"""{_WITH_MART},
cohorts AS (SELECT id, date_trunc('month', min(date))::DATE AS cohort_month FROM mart GROUP BY id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, date)::INTEGER AS months_since,
       count(DISTINCT id) AS active_customers, cohort_size, count(DISTINCT id) / cohort_size AS retention
FROM mart JOIN cohorts USING (id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
"""

# Recursively extend the frequent itemsets one class at a time, tracking the tickets that contain each.
FREQUENT_CLASS_SETS_SQL = f"""
WITH RECURSIVE lines AS (SELECT DISTINCT ticket_no, product_class FROM ({MART_SQL}) WHERE product_class IS NOT NULL),
total AS (SELECT count(DISTINCT ticket_no) AS n FROM lines),
held(classes, ticket_no) AS (
    SELECT DISTINCT []::VARCHAR[], ticket_no FROM lines
    UNION ALL
    SELECT list_append(classes, product_class), ticket_no
    FROM held JOIN lines USING (ticket_no)
    WHERE len(classes) = 0 OR product_class > classes[-1]
    QUALIFY 200 * count(*) OVER (PARTITION BY classes, product_class) >= (SELECT greatest(n, 2000) FROM total)
)
SELECT classes, len(classes)::INTEGER AS set_size, count(*) AS baskets, count(*) / (SELECT n FROM total) AS support
FROM held WHERE len(classes) > 0 GROUP BY classes
"""

CLASS_RULES_SQL = f"""
WITH frequent AS ({FREQUENT_CLASS_SETS_SQL}),
rules AS (SELECT classes, unnest(classes) AS offer, baskets FROM frequent)
SELECT premise.classes AS given, offer, rules.baskets, rules.baskets / premise.baskets AS confidence,
       confidence / single.support AS lift
FROM rules
JOIN frequent AS premise ON premise.classes = list_filter(rules.classes, lambda other: other != offer)
JOIN frequent AS single ON single.classes = [offer]
"""

DUPLICATE_LINE_SUMMARY_SQL = f"""{_WITH_MART}
SELECT date_trunc('month', date)::DATE AS sales_month, count(*) AS row_count,
       count(*) FILTER (copy_no > 1) AS repeated_rows, sum(price) AS total_price,
       sum(IF(copy_no > 1 OR price IS NULL, price, 0)) AS repeated_price
FROM (SELECT *, row_number() OVER (PARTITION BY mart) AS copy_no FROM mart) GROUP BY ALL
"""

SHARED_ACCOUNTS_SQL = f"""{_WITH_MART}
SELECT customer_id, count(DISTINCT id) AS customer_keys, count(DISTINCT [first_name]) AS report_rows,
       sum(price)::DECIMAL(28, 2) AS total_price
FROM mart WHERE customer_id IS NOT NULL GROUP BY ALL HAVING customer_keys > 1
"""

SPELLING_VARIANTS_SQL = f"""{_WITH_MART},
spellings AS (SELECT category, lower(trim(category, ' ')) AS plain, count(*) AS row_count FROM mart GROUP BY ALL),
usual AS (SELECT plain, first(category ORDER BY row_count DESC, category) AS usual_spelling FROM spellings GROUP BY ALL)
SELECT category, usual_spelling, row_count FROM spellings JOIN usual USING (plain) WHERE category != usual_spelling
"""
