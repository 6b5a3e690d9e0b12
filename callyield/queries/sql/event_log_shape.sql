SELECT (SELECT count(*) FROM documents WHERE origin = 'file') AS n_rows,
       (SELECT count(DISTINCT path) FROM document_values WHERE value_type <> 'OBJECT') AS n_columns
