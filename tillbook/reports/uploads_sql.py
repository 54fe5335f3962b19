"""Independent DuckDB SQL implementation of the duplicate uploads report, used as a reference in tests."""

DUPLICATE_UPLOADS = """
SELECT upload_id, shop_id, received_at, first(upload_id) OVER same_file AS first_upload_id,
       first(received_at) OVER same_file AS first_received_at
FROM uploads WINDOW same_file AS (PARTITION BY shop_id, content ORDER BY received_at, upload_id)
QUALIFY upload_id <> first_upload_id
"""
