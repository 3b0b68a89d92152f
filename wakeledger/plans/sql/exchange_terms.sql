-- uses: elementary_terms, fuel_terms
SELECT * FROM elementary_terms UNION ALL BY NAME SELECT * FROM fuel_terms
