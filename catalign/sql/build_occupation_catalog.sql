-- The occupation dimension: job-title rows with the parent code derived from the title code.
SELECT fila AS ord, codigo_gran_grupo AS gran_grupo,
       nullif(regexp_extract(codigo_denominacion, '^([0-9]+)\.', 1), '') AS codigo_ocupacion,
       nombre_ocupacion, codigo_denominacion, nombre_denominacion, area_cualificacion
FROM occupation_sheet
WHERE codigo_denominacion IS NOT NULL AND contains(codigo_denominacion, '.')
  AND nombre_denominacion IS NOT NULL
