WITH cells AS (
    UNPIVOT (SELECT r, COLUMNS(* EXCLUDE (r))::VARCHAR FROM (SELECT row_number() OVER () AS r, * FROM raw_data))
    ON COLUMNS(* EXCLUDE (r)) INTO NAME c VALUE v
), names AS (
    SELECT column_name AS c FROM (DESCRIBE raw_data)
), joint AS (
    SELECT a.c AS determinant, n.c AS dependent, hash(a.v) AS x, hash(b.v) AS y, count(*) AS n
    FROM cells a JOIN names n ON a.c <> n.c LEFT JOIN cells b ON a.r = b.r AND b.c = n.c
    GROUP BY ALL
), per_value AS (
    SELECT determinant, dependent, x, sum(n) AS s, max(n) AS m FROM joint GROUP BY ALL
), found AS (
    SELECT determinant, dependent, sum(s) AS s, count(*) AS k, sum(s - m) AS e FROM per_value GROUP BY ALL
)
SELECT a.c AS determinant, b.c AS dependent, coalesce(s, 0)::BIGINT AS rows_compared, coalesce(k, 0)::BIGINT AS determinant_values,
       coalesce(e, 0)::BIGINT AS exceptions, 1 - e::DOUBLE / s AS strength
FROM names a JOIN names b ON a.c <> b.c LEFT JOIN found ON determinant = a.c AND dependent = b.c
