-- Trimmed namespace and the source, profile and drift table names per monitor.
SELECT monitor_id, trim(catalog_name) AS catalog, trim(schema_name) AS schema,
       trim(catalog_name) || '.' || trim(schema_name) || '.' || trim(table_name) AS source_table,
       trim(catalog_name) || '.' || trim(schema_name) || '.' || trim(table_name) || '_profile_metrics' AS profile_table,
       trim(catalog_name) || '.' || trim(schema_name) || '.' || trim(table_name) || '_drift_metrics' AS drift_table,
       is_active
FROM monitors
