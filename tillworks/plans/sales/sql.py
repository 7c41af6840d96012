"""Reference DuckDB SQL for the sales queries. Tests compare each query's result with its SQL equivalent."""

_THRESHOLD_FILTER = "monto >= 50 AND NOT isnan(monto)"
_NET_AMOUNT = "CASE WHEN monto > 100 THEN monto * 0.9 ELSE monto END"
_SALES_CUSTOMERS_JOIN = (
    "ventas v JOIN clientes c ON v.cliente_id IS NOT DISTINCT FROM c.id"
)
_CURRENT_CUSTOMERS = """(
    SELECT id, nombre, edad FROM clientes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fecha DESC NULLS LAST, nombre DESC NULLS LAST, edad DESC NULLS LAST) = 1)"""
_BASE_THRESHOLD = r"""(
    SELECT coalesce(try_cast(regexp_extract(body, '(?m)^umbral_monto: *(\S+)', 1) AS DOUBLE), 50)
    FROM param_files WHERE file_name = 'base.yaml')"""

SALES_REPORT = f"""
SELECT cliente_id, nullif(producto, '') AS producto, monto, v.fecha AS fecha_x, lote, pos,
       id, nullif(nombre, '') AS nombre, edad, c.fecha AS fecha_y
FROM {_SALES_CUSTOMERS_JOIN} WHERE monto >= {_BASE_THRESHOLD} AND NOT isnan(monto)
"""

SALES_WITH_CUSTOMERS = f"""
SELECT cliente_id, producto, monto, v.fecha AS fecha_x, lote, pos, id, nombre, edad, c.fecha AS fecha_y FROM {_SALES_CUSTOMERS_JOIN}
"""

REPORT_ROWS = f"SELECT lote, pos, cliente_id, producto, monto, id, nombre, edad FROM {_SALES_CUSTOMERS_JOIN} WHERE {_THRESHOLD_FILTER}"

SALES_AT_THRESHOLD = f"SELECT * FROM ventas WHERE {_THRESHOLD_FILTER}"

SALES_CSV_EXPORT = """
SELECT * REPLACE (nullif(producto, '') AS producto, CASE WHEN NOT isnan(monto) THEN monto END AS monto) FROM ventas
"""

SALES_DISCOUNT = f"SELECT lote, pos, cliente_id, producto, monto, {_NET_AMOUNT} AS monto_final FROM ventas"

DISCOUNTED_SALES = f"{SALES_DISCOUNT} WHERE monto > 100 AND isfinite(monto)"

DISTINCT_SALES = f"SELECT DISTINCT cliente_id, producto, monto, fecha, {_NET_AMOUNT} AS monto_final FROM ventas"

JOINED_AND_FILTERED_COUNTS = f"""
SELECT count(*) AS filas_procesadas, count(*) FILTER ({_THRESHOLD_FILTER}) AS filas_filtradas FROM {_SALES_CUSTOMERS_JOIN}
"""

SALES_RUN_LOG = f"""
SELECT *, 'Job ejecutado correctamente.' || chr(10) || 'Filas procesadas: ' || filas_procesadas || chr(10)
          || 'Filas filtradas: ' || filas_filtradas || chr(10) AS log_text
FROM ({JOINED_AND_FILTERED_COUNTS})
"""

WRITTEN_RUN_LOG = f"SELECT unnest(string_split(rtrim(log_text, chr(10)), chr(10))) AS line FROM ({SALES_RUN_LOG})"

SALES_REPORT_IN_ORDER = f"""
SELECT row_number() OVER (ORDER BY lote, pos, nullif(nombre, '') NULLS FIRST, edad NULLS FIRST) AS row_no,
       cliente_id, nullif(producto, '') AS producto, monto, id, nullif(nombre, '') AS nombre, edad
FROM ({REPORT_ROWS})
"""

SALES_REPORT_CLEAN = f"""
SELECT lote, pos, cliente_id, producto, fecha, monto, {_NET_AMOUNT} AS monto_final, nombre, edad
FROM ventas JOIN {_CURRENT_CUSTOMERS} ON cliente_id = id WHERE {_THRESHOLD_FILTER}
QUALIFY row_number() OVER (PARTITION BY cliente_id, producto, monto, fecha ORDER BY lote, pos) = 1
"""

_SALES_WITH_MATCH_COUNTS = """(
    SELECT *, (SELECT count(*) FROM clientes WHERE id IS NOT DISTINCT FROM cliente_id) AS pairs FROM ventas)"""

SALES_REPORT_INCREMENTAL = f"""
SELECT *, (sum(filas_filtradas) OVER (ORDER BY lote))::BIGINT AS filtradas_to_date
FROM (SELECT lote, count(*) AS n_sales, sum(pairs)::BIGINT AS filas_procesadas,
             coalesce(sum(pairs) FILTER ({_THRESHOLD_FILTER}), 0)::BIGINT AS filas_filtradas
      FROM {_SALES_WITH_MATCH_COUNTS} GROUP BY lote)
"""

SALES_REPORT_RECONCILIATION = f"""
SELECT fecha::DATE AS sale_date,
       CASE WHEN pairs = 0 THEN 'no_customer' WHEN monto IS NULL OR isnan(monto) THEN 'no_amount'
            WHEN monto < 50 THEN 'below_threshold' ELSE 'reported' END AS reason,
       count(*) AS n_sales, sum(pairs)::BIGINT AS n_pairs
FROM {_SALES_WITH_MATCH_COUNTS} GROUP BY ALL
"""

DAILY_COUNTS = f"""
SELECT v.fecha::DATE AS sale_date, count(*) AS filas_procesadas, count(*) FILTER ({_THRESHOLD_FILTER}) AS filas_filtradas,
       coalesce(sum(monto) FILTER ({_THRESHOLD_FILTER}), 0) AS kept_monto
FROM {_SALES_CUSTOMERS_JOIN} GROUP BY ALL
"""

ORPHAN_SALES = f"""
SELECT cliente_id, count(*) AS n_sales, count(*) FILTER ({_THRESHOLD_FILTER}) AS n_lost,
       coalesce(sum(monto) FILTER ({_THRESHOLD_FILTER}), 0) AS lost_monto, min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM {_SALES_WITH_MATCH_COUNTS} WHERE pairs = 0 GROUP BY cliente_id
"""

DUPLICATE_CUSTOMER_IDS = f"""
SELECT id, n_rows, n_versions, count(monto) AS n_kept, count(monto) * (n_rows - 1) AS extra_rows,
       coalesce(sum(monto), 0) * (n_rows - 1) AS extra_monto
FROM (SELECT id, count(*) AS n_rows, count(DISTINCT (nombre, edad)) AS n_versions
      FROM clientes GROUP BY id HAVING count(*) > 1)
LEFT JOIN ({SALES_AT_THRESHOLD}) ON id IS NOT DISTINCT FROM cliente_id
GROUP BY id, n_rows, n_versions
"""

DELIVERY_DUPLICATES = """
SELECT lote, count(*) AS n_rows, count(*) FILTER (nth_of_sale = 1) AS n_new,
       count(DISTINCT pos) FILTER (nth_place_of_sale > 1) AS n_resent, count(*) - count(DISTINCT pos) AS n_doubled
FROM (SELECT *, row_number() OVER sale AS nth_of_sale, dense_rank() OVER sale AS nth_place_of_sale
      FROM ventas WINDOW sale AS (PARTITION BY cliente_id, producto, monto, fecha ORDER BY lote, pos))
GROUP BY lote
"""

SALES_LATENESS = f"""
SELECT date_diff('day', fecha::DATE, newest::DATE) AS days_late, count(DISTINCT lote) AS n_deliveries,
       count(*) AS n_sales, coalesce(sum(monto) FILTER ({_THRESHOLD_FILTER}), 0) AS kept_monto
FROM (SELECT *, max(fecha) OVER (PARTITION BY lote) AS newest FROM ventas) GROUP BY days_late
"""

THRESHOLD_SENSITIVITY = f"""
SELECT umbral_monto, count(monto) AS n_rows, count(DISTINCT id) AS n_customers, coalesce(sum(monto), 0) AS total_monto
FROM (SELECT unnest([0, 10, 25, 50, 75, 100, 250, 500, 1000])::DOUBLE AS umbral_monto)
LEFT JOIN (SELECT monto, id FROM {_SALES_CUSTOMERS_JOIN} WHERE NOT isnan(monto)) ON monto >= umbral_monto
GROUP BY umbral_monto
"""

DISCOUNT_COST_BY_PRODUCT = f"""
SELECT producto, count(*) AS n_rows, count(*) FILTER (monto > 100) AS n_discounted,
       count(*) FILTER (monto > 100 AND monto * 0.9 < 100) AS n_undercut, sum(monto) AS gross_monto,
       sum({_NET_AMOUNT}) AS net_monto, coalesce(sum(monto / 10) FILTER (monto > 100), 0) AS discount_monto
FROM ({REPORT_ROWS}) GROUP BY producto
"""

CUSTOMER_REPORT_TOTALS = f"""
SELECT id, nombre, edad, count(lote) AS n_sales, count(*) FILTER ({_THRESHOLD_FILTER}) AS n_kept,
       coalesce(sum(monto) FILTER ({_THRESHOLD_FILTER}), 0) AS kept_monto, coalesce(sum({_NET_AMOUNT}) FILTER ({_THRESHOLD_FILTER}), 0) AS net_monto,
       max(fecha) AS last_fecha
FROM {_CURRENT_CUSTOMERS} LEFT JOIN ventas ON id = cliente_id GROUP BY id, nombre, edad
"""

REPORT_BY_PRODUCT_AND_AGE = f"""
SELECT ['both', 'product', 'age', 'total'][grouping(producto, age_band) + 1] AS grain, producto, age_band,
       count(*) AS n_rows, count(DISTINCT id) AS n_customers, sum(monto) AS total_monto
FROM (SELECT *, CASE WHEN edad >= 0 THEN edad // 10 * 10 END AS age_band FROM ({REPORT_ROWS}))
GROUP BY CUBE (producto, age_band) HAVING count(*) > 0
"""

TOP_CUSTOMERS_PER_PRODUCT = f"""
SELECT producto, row_number() OVER (PARTITION BY producto ORDER BY total_monto DESC, id) AS place,
       id, nombre, n_sales, total_monto
FROM (SELECT producto, id, nombre, count(*) AS n_sales,
             round(sum(monto::VARCHAR::DECIMAL(38, 18)), 2)::DOUBLE AS total_monto
      FROM ventas JOIN {_CURRENT_CUSTOMERS} ON cliente_id = id
      WHERE producto IS NOT NULL AND {_THRESHOLD_FILTER} GROUP BY producto, id, nombre)
QUALIFY place <= 10
"""
