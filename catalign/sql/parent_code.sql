-- Parent occupation code: the leading ASCII digits of a title code when a dot follows them.
SELECT fila, codigo_denominacion AS codigo,
       nullif(regexp_extract(codigo_denominacion, '^([0-9]+)\.', 1), '') AS codigo_padre
FROM occupation_sheet
