-- A new log holds the control totals of one run.
-- uses: batch_reconciliation
SELECT *, DATE '2021-03-03' AS checked_on FROM batch_reconciliation
