-- uses: electorate
SELECT voter_id, voter_id % 5 = 0 AS holdout, voted FROM electorate
