"""Reference SQL for the log queries that plain DuckDB SQL can express. Tests compare query results against it."""

LOG_CHUNK_OFFSETS = """
SELECT cluster_id, stream, seq, status,
       (sum(n_bytes) OVER (PARTITION BY cluster_id, stream ORDER BY seq) - n_bytes)::BIGINT AS start_offset, n_bytes
FROM (SELECT DISTINCT cluster_id, stream, seq,
             CASE WHEN coalesce(data, '') = '' THEN 'empty'
                  WHEN regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') THEN 'ok'
                  ELSE 'invalid' END AS status,
             CASE WHEN status = 'ok' THEN length(rtrim(data, '=')) * 3 // 4 ELSE 0 END AS n_bytes
      FROM log_chunks)
"""
