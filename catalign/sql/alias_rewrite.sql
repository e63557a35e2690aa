-- Folded municipality keys with a known alias replaced once by its official name.
WITH al AS (SELECT alias, arg_min(nombre_oficial, alias_id) AS nombre_oficial FROM place_aliases GROUP BY alias),
recs AS (SELECT ID, municipio, regexp_replace(upper(strip_accents(coalesce(municipio, ''))), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS clave FROM seeker_records)
SELECT ID, municipio, clave, coalesce(al.nombre_oficial, clave) AS clave_final,
       coalesce(al.nombre_oficial <> clave, false) AS por_alias
FROM recs LEFT JOIN al ON recs.clave = al.alias
