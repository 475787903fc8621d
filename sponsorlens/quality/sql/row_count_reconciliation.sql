SELECT table_name, total_rows FROM critical_null_audit
