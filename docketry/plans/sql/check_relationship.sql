-- uses: valid_decisions, clean_crosswalk
SELECT decision_id, body
FROM valid_decisions ANTI JOIN clean_crosswalk ON body = chamber
WHERE contains(body, 'CAMARA DE DIREITO')
