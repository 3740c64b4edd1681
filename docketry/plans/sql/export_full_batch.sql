SELECT coalesce(COLUMNS(* EXCLUDE (nomemagrel, texto, textosemformat, tese))::VARCHAR, '')
FROM court_extract
