"""DuckDB reference queries over the input tables, used by the tests as expected results for the sales jobs.

Net changes are computed with EXCEPT ALL, which cancels identical rows one for one and treats nulls as equal.
"""

SALE_COLUMNS = "id, product, price, amount, store_id"
_FINAL_COLUMNS = f"{SALE_COLUMNS}, location, employees"
_PER_SET = f"round_no, {SALE_COLUMNS}"


def _row_images_sql(
    action: str, columns: str = SALE_COLUMNS, where: str = "true"
) -> str:
    return f"SELECT {columns} FROM sales_changes WHERE change_action = '{action}' AND {where}"


def _net_inserts_sql(columns: str = SALE_COLUMNS) -> str:
    return f"{_row_images_sql('INSERT', columns)} EXCEPT ALL {_row_images_sql('DELETE', columns)}"


def _diff_sql(old_sql: str, new_sql: str) -> str:
    return f"""
    SELECT *, 'INSERT' AS change_action FROM (({new_sql}) EXCEPT ALL ({old_sql}))
    UNION ALL SELECT *, 'DELETE' FROM (({old_sql}) EXCEPT ALL ({new_sql}))
    """


def _net_changes_sql(columns: str = SALE_COLUMNS, where: str = "true") -> str:
    return _diff_sql(
        _row_images_sql("DELETE", columns, where),
        _row_images_sql("INSERT", columns, where),
    )


def _staging_snapshot_sql(where: str) -> str:
    inserts_sql = _row_images_sql("INSERT", where=where)
    deletes_sql = _row_images_sql("DELETE", where=where)
    return f"(FROM sales_raw_staging UNION ALL {inserts_sql}) EXCEPT ALL {deletes_sql}"


def _enriched_sales_sql(sales_sql: str, columns: str = _FINAL_COLUMNS) -> str:
    return f"SELECT {columns} FROM ({sales_sql}) JOIN store_table USING (store_id)"


def _merge_steps_sql(initial_sql: str, round_filter: str) -> str:
    """Build a query for the initial target rows and each merge's source rows. `arrives` flags an id's first step."""
    return f"""
    SELECT *, id IS NULL OR round_no = min(round_no) OVER (PARTITION BY id) AS arrives,
           count(*) OVER (PARTITION BY id, round_no) AS offers
    FROM (
        SELECT 0 AS round_no, * FROM ({initial_sql})
        UNION ALL {_enriched_sales_sql(_net_inserts_sql(_PER_SET), f"round_no, {_FINAL_COLUMNS}")} WHERE {round_filter}
    )
    """


def _merge_result_sql(initial_sql: str, round_filter: str) -> str:
    """Build a query for the target after all merges.

    Each id keeps its original row count and takes the values of its latest non-conflicting update.
    """
    return f"""
    WITH steps AS ({_merge_steps_sql(initial_sql, round_filter)}),
    updates AS (FROM steps WHERE NOT arrives AND offers = 1 QUALIFY round_no = max(round_no) OVER (PARTITION BY id))
    SELECT {_FINAL_COLUMNS} FROM steps ANTI JOIN updates USING (id) WHERE arrives
    UNION ALL SELECT {_FINAL_COLUMNS} FROM (SELECT id FROM steps WHERE arrives) JOIN updates USING (id)
    """


ENRICHED_STAGING_SQL = _enriched_sales_sql("FROM sales_raw_staging")
NET_CHANGES_PER_SET_SQL = _net_changes_sql(_PER_SET)
STAGING_AFTER_THIRD_SET_SQL = _staging_snapshot_sql("round_no <= 3")
APPENDED_SALES_SQL = (
    f"{ENRICHED_STAGING_SQL} UNION ALL {_enriched_sales_sql(NET_CHANGES_PER_SET_SQL)}"
)
MERGED_SALES_SQL = _merge_result_sql(ENRICHED_STAGING_SQL, "true")
SET_ASIDE_SALES_SQL = f"""
SELECT {_FINAL_COLUMNS} FROM ({_merge_steps_sql(ENRICHED_STAGING_SQL, "true")}) WHERE NOT arrives AND offers > 1
"""
APPENDED_THEN_MERGED_SALES_SQL = _merge_result_sql(
    f"{APPENDED_SALES_SQL} WHERE round_no <= 2", "round_no > 2"
)

# Deleting a missing row is a no-op, so a row's count is its final running sum minus the lowest negative one, if any.
MIRRORED_SALES_SQL = _enriched_sales_sql(f"""
    SELECT {SALE_COLUMNS}, unnest(range((arg_max(balance, round_no) - least(min(balance), 0))::BIGINT))
    FROM (
        SELECT *, sum(weight) OVER (PARTITION BY {SALE_COLUMNS} ORDER BY round_no) AS balance
        FROM (
            SELECT 0 AS round_no, *, 1 AS weight FROM sales_raw_staging
            UNION ALL SELECT {_PER_SET}, IF(change_action = 'INSERT', 1, -1) FROM sales_changes
        )
    ) GROUP BY {SALE_COLUMNS}
""")

_WITH_MERGE_SIDES = f"WITH target AS ({ENRICHED_STAGING_SQL}), source AS ({_enriched_sales_sql(_net_inserts_sql())})"

MERGE_OUTCOMES_SQL = f"""{_WITH_MERGE_SIDES},
offers AS (SELECT id, count(*) AS n FROM source GROUP BY id)
SELECT {_FINAL_COLUMNS}, IF(n > 1, 'conflict', 'kept') AS merge_outcome
FROM target LEFT JOIN offers USING (id) WHERE n IS DISTINCT FROM 1
UNION ALL
SELECT {_FINAL_COLUMNS}, 'updated'
FROM (SELECT id FROM target JOIN offers USING (id) WHERE n = 1) JOIN source USING (id)
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN target USING (id)
"""

MERGE_CONFLICTS_SQL = f"""{_WITH_MERGE_SIDES}
SELECT id, count(*) AS source_rows, count(DISTINCT ({_FINAL_COLUMNS})) AS source_versions, target_rows
FROM source JOIN (SELECT id, count(*) AS target_rows FROM target GROUP BY id) USING (id)
GROUP BY id, target_rows HAVING count(*) > 1
"""

FINAL_TABLE_DRIFT_SQL = f"""
WITH maintained AS ({MERGED_SALES_SQL}), rebuilt AS ({_enriched_sales_sql(_staging_snapshot_sql("true"))}),
counted AS (
    SELECT id,
           (SELECT count(*) FROM maintained WHERE id IS NOT DISTINCT FROM differing.id) AS maintained_rows,
           (SELECT count(*) FROM rebuilt WHERE id IS NOT DISTINCT FROM differing.id) AS rebuilt_rows
    FROM (SELECT DISTINCT id FROM ({_diff_sql("FROM maintained", "FROM rebuilt")})) AS differing
)
SELECT id, CASE 0 WHEN rebuilt_rows THEN 'extra' WHEN maintained_rows THEN 'missing' ELSE 'different' END AS drift,
       maintained_rows, rebuilt_rows
FROM counted
"""

CORRECTED_STAGING_SQL = """
SELECT * REPLACE (CASE id WHEN 1 THEN 'potato' WHEN 3 THEN 'green apple' ELSE product END AS product)
FROM sales_raw_staging
"""

CLEANUP_CHANGES_SQL = _diff_sql(
    "FROM sales_raw_staging",
    """
    SELECT id, coalesce(nullif(product, ''), 'unknown') AS product, price, coalesce(amount, 1) AS amount, store_id
    FROM sales_raw_staging WHERE price IS NOT NULL AND (amount < 0) IS NOT TRUE
    """,
)

PENDING_BY_STREAM_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS stream_name, * FROM ({_net_changes_sql(where=f'round_no > {created_after_round}')})"
    for name, created_after_round in [("early", 0), ("late", 2), ("replaced", 3)]
)

RECOVERY_DRILL_SQL = f"""
WITH net AS ({NET_CHANGES_PER_SET_SQL}),
counted AS (
    SELECT round_no,
           (SELECT count(*) FROM net WHERE round_no = sets.round_no) AS pending,
           (SELECT count(*) FROM net JOIN store_table USING (store_id)
            WHERE round_no = sets.round_no AND change_action = 'INSERT') AS appended_rows
    FROM (SELECT DISTINCT round_no FROM sales_changes) AS sets
)
SELECT round_no, pending AS pending_before, pending AS pending_after_failures, 0::BIGINT AS pending_after_success,
       appended_rows, sum(appended_rows) OVER (ORDER BY round_no)::BIGINT AS target_rows
FROM counted
"""

VERSION_HISTORY_SQL = f"""
SELECT *, valid_to_seq IS NULL AS is_current FROM (
    SELECT *, NULL::BIGINT AS valid_from_seq,
           (SELECT min(change_seq) FROM sales_changes WHERE id = staged.id) AS valid_to_seq
    FROM sales_raw_staging AS staged
    UNION ALL
    SELECT {SALE_COLUMNS}, change_seq, lead(change_seq) OVER (PARTITION BY id ORDER BY change_seq)
    FROM sales_changes QUALIFY change_action = 'INSERT'
) WHERE id IS NOT NULL
"""

_WITH_STORES_PER_SET = f"""
WITH arrivals AS ({_net_inserts_sql(_PER_SET)}),
sets AS (SELECT DISTINCT round_no AS as_of FROM sales_changes),
updated AS (
    SELECT as_of, store_id, location, employees FROM sets JOIN store_updates ON round_no <= as_of
    QUALIFY update_seq = max(update_seq) OVER (PARTITION BY as_of, store_id)
),
stores AS (
    FROM (SELECT unnest((SELECT list(as_of) FROM sets)) AS as_of, * FROM store_table)
    ANTI JOIN updated USING (as_of, store_id)
    UNION ALL FROM updated
)"""

SALES_WITH_CURRENT_STORES_SQL = f"""{_WITH_STORES_PER_SET}
SELECT round_no, {_FINAL_COLUMNS} FROM arrivals JOIN stores USING (store_id) WHERE as_of = round_no
"""

LOADED_AND_PARKED_SALES_SQL = f"""{_WITH_STORES_PER_SET}
SELECT round_no, {_FINAL_COLUMNS}, as_of AS loaded_round
FROM (
    SELECT *, (SELECT min(as_of) FROM stores WHERE store_id = arrivals.store_id AND as_of >= round_no) AS as_of
    FROM arrivals
) LEFT JOIN stores USING (store_id, as_of)
"""

SALES_WITH_UPDATED_STORES_SQL = f"""
WITH stores AS (
    FROM store_table ANTI JOIN store_updates USING (store_id)
    UNION ALL
    SELECT store_id, location, employees FROM store_updates
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY round_no DESC, update_seq DESC) = 1
)
SELECT {_FINAL_COLUMNS} FROM sales_raw_staging JOIN stores USING (store_id)
"""

STORE_TOTALS_SQL = f"""
SELECT store_id, sum(weight)::BIGINT AS sale_rows,
       sum(weight * IF(abs(price * amount) < 1e20, price * amount, 0)::VARCHAR::DECIMAL(26, 5)) AS revenue
FROM (
    SELECT *, 1 AS weight FROM sales_raw_staging
    UNION ALL SELECT {SALE_COLUMNS}, IF(change_action = 'INSERT', 1, -1) FROM sales_changes
) GROUP BY store_id
"""

REVENUE_BY_STORE_SQL = f"""
SELECT store_id, location, employees, count(*) AS sale_rows, count(DISTINCT product) AS products,
       sum(price * amount) AS revenue, IF(employees > 0, revenue / employees, NULL) AS revenue_per_employee
FROM ({ENRICHED_STAGING_SQL}) GROUP BY store_id, location, employees
"""

STORE_MISMATCHES_SQL = f"""
WITH usage AS (
    SELECT store_id, (SELECT count(*) FROM store_table WHERE store_id = uses.store_id) AS store_rows,
           count(*) FILTER (staged) AS staging_rows, count(*) FILTER (NOT staged) AS change_rows
    FROM (
        SELECT store_id, true AS staged FROM sales_raw_staging UNION ALL {_row_images_sql("INSERT", "store_id, false")}
    ) AS uses
    GROUP BY store_id
)
SELECT store_id, IF(store_id IS NULL, 'null_store', IF(store_rows = 0, 'unknown_store', 'repeated_store')) AS problem,
       store_rows, staging_rows, change_rows
FROM usage WHERE store_rows != 1
"""
