-- uses: voter_profiles
SELECT voter_id, known_score IS NOT NULL AND voter_id % 5 = 0 AS holdout, known_score
FROM (SELECT *, if(support_score BETWEEN 0 AND 100, support_score, NULL) AS known_score FROM voter_profiles)
