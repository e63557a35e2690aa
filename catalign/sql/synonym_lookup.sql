-- Folded education values equal to a folded synonym (tried first) or level, lowest rule id within a kind.
WITH rules AS (
  SELECT regla_id, tipo, nivel, regexp_replace(lower(strip_accents(clave)), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k FROM schooling_rules),
exact AS (
  SELECT k, arg_min(nivel, struct_pack(t := CASE WHEN tipo = 'sinonimo' THEN 0 ELSE 1 END, r := regla_id)) AS nivel
  FROM rules WHERE k <> '' GROUP BY k),
keys AS (SELECT DISTINCT regexp_replace(lower(strip_accents(coalesce(nivel_escolaridad, ''))), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS clave FROM seeker_records)
SELECT clave, nivel, 'exacto' AS metodo, 100.0 AS score
FROM keys JOIN exact ON keys.clave = exact.k WHERE clave <> ''
