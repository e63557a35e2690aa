-- Job-title rows of the occupation sheet: a dotted code and a title present.
SELECT fila, codigo_gran_grupo, codigo_ocupacion, nombre_ocupacion, codigo_denominacion,
       nombre_denominacion, area_cualificacion
FROM occupation_sheet
WHERE codigo_denominacion IS NOT NULL AND contains(codigo_denominacion, '.')
  AND nombre_denominacion IS NOT NULL
