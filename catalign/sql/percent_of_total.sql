-- Share of all records per typed gender, rounded half-even to two decimals, with a text label.
WITH g AS (SELECT genero, count(*) AS registros FROM seeker_records GROUP BY genero),
t AS (SELECT count(*) AS total FROM seeker_records),
p AS (SELECT genero, registros, round_even(registros / total * 100, 2) AS pct FROM g, t)
SELECT genero, registros, pct, CAST(pct AS VARCHAR) || '%' AS etiqueta FROM p
