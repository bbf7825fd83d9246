"""DuckDB reference queries used to test the output of the sales feed jobs."""

SALES_FEED_INGEST = r"""
WITH classified AS (
    SELECT line_id, string_split(raw_line, ',') AS f,
           CASE
               WHEN coalesce(raw_line, '') = '' THEN 'empty'
               WHEN starts_with(raw_line, 'row_id,') THEN 'header'
               WHEN len(f) <> 6 THEN 'field_count'
               WHEN list_bool_and([regexp_full_match(id, '[0-9]{1,18}') FOR id IN [f[1], f[3], f[4]]])
                    AND length(f[2]) = 10 AND try_cast(f[2] AS DATE)::VARCHAR = f[2]
                    AND regexp_full_match(f[5], '(-?[0-9]{1,18}(\.[0-9]+)?)?')
                    AND f[6] IN ('True', 'False', '') THEN 'valid'
               ELSE 'bad_value'
           END AS status,
           CASE WHEN status = 'valid' THEN f END AS v
    FROM sales_feed
)
SELECT line_id, status, v[1]::BIGINT AS row_id, v[2]::DATE AS sale_date, v[3]::BIGINT AS store_nbr,
       v[4]::BIGINT AS item_nbr, nullif(v[5], '')::DOUBLE AS unit_sales, nullif(v[6], '')::BOOLEAN AS onpromotion
FROM classified
"""

NEWEST_FEED_VERSIONS = f"""
SELECT row_id, sale_date, store_nbr, item_nbr, unit_sales, onpromotion, line_id, received_at,
       count(*) OVER sale AS versions
FROM ({SALES_FEED_INGEST}) JOIN sales_feed USING (line_id)
WHERE status = 'valid'
WINDOW sale AS (PARTITION BY sale_date, store_nbr, item_nbr)
QUALIFY row_number() OVER (sale ORDER BY received_at DESC, line_id DESC) = 1
"""

SALES_FEED_UPSERT = f"""
WITH newest AS (SELECT * EXCLUDE (line_id, received_at, versions) FROM ({NEWEST_FEED_VERSIONS}))
SELECT DISTINCT *, 'kept' AS origin FROM daily_sales ANTI JOIN newest USING (sale_date, store_nbr, item_nbr)
UNION ALL SELECT *, 'updated' FROM newest SEMI JOIN daily_sales USING (sale_date, store_nbr, item_nbr)
UNION ALL SELECT *, 'inserted' FROM newest ANTI JOIN daily_sales USING (sale_date, store_nbr, item_nbr)
"""
