(
  WITH v AS (SELECT doc_id, modified, count(*) AS n, any_value(docstatus) AS docstatus, any_value(grand_total) AS amount FROM sales_orders GROUP BY doc_id, modified),
  d AS (SELECT doc_id, sum(n) AS rows, count(*) AS versions, arg_max(docstatus, modified) AS cur,
               count(DISTINCT amount) FILTER (WHERE docstatus = 1) AS sub_amounts FROM v GROUP BY doc_id)
  SELECT 'sales_orders' AS table_name, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS copies, count(*) AS documents,
    count(*) FILTER (WHERE versions > 1) AS versioned, CAST(max(versions) AS INTEGER) AS max_versions,
    count(*) FILTER (WHERE cur = 2) AS cancelled, count(*) FILTER (WHERE sub_amounts > 1) AS resubmitted_changes FROM d) UNION ALL (
  WITH v AS (SELECT doc_id, modified, count(*) AS n, any_value(docstatus) AS docstatus, any_value(grand_total) AS amount FROM delivery_notes GROUP BY doc_id, modified),
  d AS (SELECT doc_id, sum(n) AS rows, count(*) AS versions, arg_max(docstatus, modified) AS cur,
               count(DISTINCT amount) FILTER (WHERE docstatus = 1) AS sub_amounts FROM v GROUP BY doc_id)
  SELECT 'delivery_notes' AS table_name, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS copies, count(*) AS documents,
    count(*) FILTER (WHERE versions > 1) AS versioned, CAST(max(versions) AS INTEGER) AS max_versions,
    count(*) FILTER (WHERE cur = 2) AS cancelled, count(*) FILTER (WHERE sub_amounts > 1) AS resubmitted_changes FROM d) UNION ALL (
  WITH v AS (SELECT doc_id, modified, count(*) AS n, any_value(docstatus) AS docstatus, any_value(grand_total) AS amount FROM sales_invoices GROUP BY doc_id, modified),
  d AS (SELECT doc_id, sum(n) AS rows, count(*) AS versions, arg_max(docstatus, modified) AS cur,
               count(DISTINCT amount) FILTER (WHERE docstatus = 1) AS sub_amounts FROM v GROUP BY doc_id)
  SELECT 'sales_invoices' AS table_name, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS copies, count(*) AS documents,
    count(*) FILTER (WHERE versions > 1) AS versioned, CAST(max(versions) AS INTEGER) AS max_versions,
    count(*) FILTER (WHERE cur = 2) AS cancelled, count(*) FILTER (WHERE sub_amounts > 1) AS resubmitted_changes FROM d) UNION ALL (
  WITH v AS (SELECT doc_id, modified, count(*) AS n, any_value(docstatus) AS docstatus, any_value(paid_amount) AS amount FROM payment_entries GROUP BY doc_id, modified),
  d AS (SELECT doc_id, sum(n) AS rows, count(*) AS versions, arg_max(docstatus, modified) AS cur,
               count(DISTINCT amount) FILTER (WHERE docstatus = 1) AS sub_amounts FROM v GROUP BY doc_id)
  SELECT 'payment_entries' AS table_name, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS copies, count(*) AS documents,
    count(*) FILTER (WHERE versions > 1) AS versioned, CAST(max(versions) AS INTEGER) AS max_versions,
    count(*) FILTER (WHERE cur = 2) AS cancelled, count(*) FILTER (WHERE sub_amounts > 1) AS resubmitted_changes FROM d) UNION ALL (
  WITH v AS (SELECT doc_id, modified, count(*) AS n, any_value(docstatus) AS docstatus, any_value(grand_total) AS amount FROM purchase_orders GROUP BY doc_id, modified),
  d AS (SELECT doc_id, sum(n) AS rows, count(*) AS versions, arg_max(docstatus, modified) AS cur,
               count(DISTINCT amount) FILTER (WHERE docstatus = 1) AS sub_amounts FROM v GROUP BY doc_id)
  SELECT 'purchase_orders' AS table_name, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS copies, count(*) AS documents,
    count(*) FILTER (WHERE versions > 1) AS versioned, CAST(max(versions) AS INTEGER) AS max_versions,
    count(*) FILTER (WHERE cur = 2) AS cancelled, count(*) FILTER (WHERE sub_amounts > 1) AS resubmitted_changes FROM d) UNION ALL (
  WITH v AS (SELECT doc_id, modified, count(*) AS n, any_value(docstatus) AS docstatus, any_value(grand_total) AS amount FROM purchase_invoices GROUP BY doc_id, modified),
  d AS (SELECT doc_id, sum(n) AS rows, count(*) AS versions, arg_max(docstatus, modified) AS cur,
               count(DISTINCT amount) FILTER (WHERE docstatus = 1) AS sub_amounts FROM v GROUP BY doc_id)
  SELECT 'purchase_invoices' AS table_name, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(versions) AS BIGINT) AS copies, count(*) AS documents,
    count(*) FILTER (WHERE versions > 1) AS versioned, CAST(max(versions) AS INTEGER) AS max_versions,
    count(*) FILTER (WHERE cur = 2) AS cancelled, count(*) FILTER (WHERE sub_amounts > 1) AS resubmitted_changes FROM d)
