SELECT * EXCLUDE (nomemagrel, texto, textosemformat, tese) FROM court_extract
