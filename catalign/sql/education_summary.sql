-- Record counts per official education level and match method, computed
-- directly from the raw records and the rule table (exact, then longest
-- contained synonym; fuzzy tier off).
WITH rules AS (
  SELECT regla_id, tipo, nivel,
         regexp_replace(lower(strip_accents(clave)), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k
  FROM schooling_rules),
exact AS (
  SELECT k, arg_min(nivel, struct_pack(t := CASE WHEN tipo = 'sinonimo' THEN 0 ELSE 1 END, r := regla_id)) AS nivel
  FROM rules WHERE k <> '' GROUP BY k),
syn AS (SELECT k, nivel, regla_id, length(k) AS len FROM rules WHERE tipo = 'sinonimo' AND k <> ''),
recs AS (
  SELECT regexp_replace(lower(strip_accents(coalesce(nivel_escolaridad, ''))), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS key
  FROM seeker_records),
keys AS (SELECT DISTINCT key FROM recs WHERE key <> ''),
part AS (
  SELECT keys.key, arg_min(syn.nivel, struct_pack(l := -syn.len, r := syn.regla_id)) AS nivel
  FROM keys JOIN syn ON contains(keys.key, syn.k) GROUP BY keys.key),
cls AS (
  SELECT CASE WHEN e.nivel IS NOT NULL THEN e.nivel ELSE p.nivel END AS nivel_educativo_norm,
         CASE WHEN e.nivel IS NOT NULL THEN 'exacto' WHEN p.nivel IS NOT NULL THEN 'parcial'
              ELSE 'no_clasificado' END AS nivel_educativo_metodo
  FROM recs LEFT JOIN exact e ON recs.key = e.k LEFT JOIN part p ON recs.key = p.key)
SELECT nivel_educativo_norm, nivel_educativo_metodo, count(*) AS registros
FROM cls WHERE nivel_educativo_norm IS NOT NULL
GROUP BY ALL ORDER BY registros DESC, nivel_educativo_norm, nivel_educativo_metodo
