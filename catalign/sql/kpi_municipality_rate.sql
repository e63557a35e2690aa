-- KPI 3: records whose municipality was validated by alias or exact name (missing-value tokens
-- read as NULL first, as in the whole job).
WITH g AS (
  SELECT fila,
         regexp_replace(codigo_departamento, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS codigo_departamento,
         regexp_replace(nombre_departamento, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS nombre_departamento,
         regexp_replace(codigo_municipio, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS codigo_municipio,
         regexp_replace(nombre_municipio, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS nombre_municipio,
         regexp_replace(tipo, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS tipo,
         regexp_replace(longitud, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS lon,
         regexp_replace(latitud, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS lat
  FROM gazetteer_sheet),
seats AS (SELECT *, row_number() OVER (PARTITION BY codigo_municipio ORDER BY fila) AS rn FROM g WHERE tipo = 'CM'),
cat AS (
  SELECT fila AS ord, codigo_departamento, nombre_departamento, codigo_municipio, nombre_municipio,
         CASE WHEN regexp_full_match(lon, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lon AS DOUBLE) END AS longitud,
         CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(lat AS DOUBLE) END AS latitud,
         regexp_replace(upper(strip_accents(nombre_municipio)), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name_key
  FROM seats WHERE rn = 1),
byname AS (SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY ord) AS rk FROM cat),
al AS (SELECT alias, arg_min(nombre_oficial, alias_id) AS nombre_oficial FROM place_aliases GROUP BY alias),
recs AS (
  SELECT ID, municipio,
         regexp_replace(upper(strip_accents(coalesce(CASE WHEN municipio IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE municipio END, ''))), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS clave
  FROM seeker_records),
keyed AS (
  SELECT recs.*, coalesce(al.nombre_oficial, recs.clave) AS clave_final
  FROM recs LEFT JOIN al ON recs.clave = al.alias),
std AS (
SELECT ID, municipio,
       b.codigo_municipio AS divipola_codigo_municipio, b.nombre_municipio AS divipola_nombre_municipio,
       b.codigo_departamento AS divipola_codigo_departamento, b.nombre_departamento AS divipola_nombre_departamento,
       b.longitud, b.latitud,
       CASE WHEN b.ord IS NULL THEN 'no_encontrado' WHEN clave_final <> clave THEN 'alias' ELSE 'exacto' END AS divipola_metodo,
       CASE WHEN b.ord IS NULL THEN 0.0 ELSE 100.0 END AS divipola_score
FROM keyed LEFT JOIN byname b ON keyed.clave_final = b.name_key AND b.rk = 1 AND keyed.clave_final <> '')
SELECT count_if(divipola_metodo IN ('exacto', 'alias', 'fuzzy')) AS kpi3_n_validados,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE round_even(count_if(divipola_metodo IN ('exacto', 'alias', 'fuzzy')) * 100.0 / count(*), 2) END
         AS kpi3_pct_municipios_validados
FROM std
