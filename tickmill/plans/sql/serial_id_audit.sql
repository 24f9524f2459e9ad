-- Per price table: rows, distinct ids, id range, rows repeating an id, ids missing inside the
-- range and the runs they form, and rows without id or date.
WITH names AS (
  SELECT * FROM (VALUES ('coin_records'), ('stock_records')) AS v(table_name)
), t AS (
  SELECT 'coin_records' AS table_name, id, date FROM coin_records
  UNION ALL
  SELECT 'stock_records' AS table_name, id, date FROM stock_records
), ids AS (
  SELECT DISTINCT table_name, id FROM t WHERE id IS NOT NULL
), runs AS (
  SELECT table_name, count(*) - 1 AS gap_runs
  FROM ids a
  WHERE NOT EXISTS (SELECT 1 FROM ids b WHERE b.table_name = a.table_name AND b.id = a.id - 1)
  GROUP BY table_name
), agg AS (
  SELECT table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids, min(id) AS min_id,
         max(id) AS max_id, count(id) - count(DISTINCT id) AS repeated_rows,
         count(*) - count(id) AS null_ids, count(*) - count(date) AS null_dates
  FROM t GROUP BY table_name
)
SELECT n.table_name, COALESCE(rows, 0) AS rows, COALESCE(distinct_ids, 0) AS distinct_ids,
       min_id, max_id, COALESCE(repeated_rows, 0) AS repeated_rows,
       COALESCE(max_id - min_id + 1 - distinct_ids, 0) AS missing_ids,
       COALESCE(gap_runs, 0) AS gap_runs, COALESCE(null_ids, 0) AS null_ids,
       COALESCE(null_dates, 0) AS null_dates
FROM names n LEFT JOIN agg USING (table_name) LEFT JOIN runs USING (table_name)
