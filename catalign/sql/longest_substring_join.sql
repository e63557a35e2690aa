-- Education values not resolved exactly, classified by the longest folded synonym they contain.
WITH rules AS (
  SELECT regla_id, tipo, nivel, regexp_replace(lower(strip_accents(clave)), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS k FROM schooling_rules),
exact AS (SELECT DISTINCT k FROM rules WHERE k <> ''),
syn AS (SELECT k, nivel, regla_id, length(k) AS len FROM rules WHERE tipo = 'sinonimo' AND k <> ''),
keys AS (
  SELECT DISTINCT regexp_replace(lower(strip_accents(coalesce(nivel_escolaridad, ''))), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS clave FROM seeker_records),
open_keys AS (SELECT clave FROM keys WHERE clave <> '' AND clave NOT IN (SELECT k FROM exact)),
best AS (
  SELECT clave, arg_min(struct_pack(s := syn.k, n := syn.nivel), struct_pack(l := -syn.len, r := syn.regla_id)) AS w
  FROM open_keys JOIN syn ON contains(open_keys.clave, syn.k) GROUP BY clave)
SELECT clave, w.s AS sinonimo, w.n AS nivel, 'parcial' AS metodo, 90.0 AS score FROM best
