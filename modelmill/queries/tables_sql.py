"""DuckDB SQL equivalents of the table queries. A stored or exported table must read back unchanged."""

ALL_SPECIMENS = "SELECT * FROM specimens"
ALL_SESSIONS = "SELECT * FROM web_sessions"
ALL_IMAGES = "SELECT * FROM image_objects"

PREDEFINED_SPLIT_COUNTS = """
SELECT CASE WHEN ml_use IN ('training', 'validation', 'test') THEN ml_use ELSE 'unassigned' END AS split_name,
       species, count(*) AS row_count, count(DISTINCT specimen_id) AS specimens
FROM specimens GROUP BY split_name, species"""
