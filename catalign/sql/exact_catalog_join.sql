-- Distinct folded municipality keys (after aliases) equal to a folded catalog name, first catalog row winning.
WITH g AS (
  SELECT fila, regexp_replace(codigo_departamento, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS codigo_departamento,
         regexp_replace(nombre_departamento, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS nombre_departamento,
         regexp_replace(codigo_municipio, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS codigo_municipio,
         regexp_replace(nombre_municipio, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS nombre_municipio,
         regexp_replace(tipo, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS tipo, regexp_replace(longitud, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS lon, regexp_replace(latitud, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS lat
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
recs AS (SELECT regexp_replace(upper(strip_accents(coalesce(municipio, ''))), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS clave FROM seeker_records),
keys AS (SELECT DISTINCT coalesce(al.nombre_oficial, clave) AS clave_final FROM recs LEFT JOIN al ON recs.clave = al.alias)
SELECT clave_final, codigo_municipio, nombre_municipio, codigo_departamento, nombre_departamento,
       longitud, latitud, 100.0 AS score
FROM keys JOIN byname b ON keys.clave_final = b.name_key AND b.rk = 1
WHERE clave_final <> ''
