-- The corrected report in the six parity columns.
-- uses: fraud_report
SELECT event_dt, passport, fio, phone, event_type, report_dt FROM fraud_report
